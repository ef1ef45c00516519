"""Jobs applying one column function to a whole landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import codes, ratings_text
from ticketlens.functions.fields import custom_fields_json, flatten_tags
from ticketlens.functions.text import clean_text, redact_pii
from ticketlens.functions.timestamps import iso_sql, parse_iso
from ticketlens.operators.current import CURRENT_TICKETS_CTE
from ticketlens.jobs.common import load_current_tickets
from ticketlens.operators.etl import TICKET_DATES
from ticketlens.operators.kpis import response_hours
from ticketlens.sources import readers


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_ratings(spark, data_dir).dropDuplicates(["id"])


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_contacts(spark, data_dir).dropDuplicates(["id"])


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        readers.scan_ratings(spark, data_dir)
        .select(codes.rating_value("ratings").alias("rating_value"))
        .filter(F.col("rating_value").isNotNull())
        .distinct()
    )


def redact_pii_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _answers(spark, data_dir).select("id", redact_pii("feedback").alias("redacted"))


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current_tickets(spark, data_dir).select("id", clean_text("description").alias("cleaned_text"))


def normalize_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets = readers.scan_tickets(spark, data_dir)
    raw = tickets.select(F.explode(F.array(*[F.col(c) for c in TICKET_DATES])).alias("raw"))
    return raw.filter(F.col("raw").isNotNull()).distinct().select("raw", parse_iso("raw").alias("parsed"))


def response_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = load_current_tickets(spark, data_dir)
    return current.select("id", response_hours(current).alias("response_hours"))


def status_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    statuses = readers.scan_tickets(spark, data_dir).select("status").filter(F.col("status").isNotNull()).distinct()
    return statuses.select("status", codes.status_name("status").alias("status_name"))


def status_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = (
        readers.scan_tickets(spark, data_dir)
        .select(codes.status_name("status").alias("n"))
        .filter(F.col("n").isNotNull())
        .distinct()
    )
    variants = names.select(
        F.explode(F.array(F.col("n"), F.upper("n"), F.concat(F.lit(" "), F.col("n"), F.lit(" ")))).alias("name")
    ).distinct()
    return variants.select("name", codes.status_code("name").alias("code"))


def rating_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _answers(spark, data_dir).select("id", codes.rating_value("ratings").alias("rating_value"))


def rating_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _codes(spark, data_dir).select("rating_value", codes.rating_label("rating_value").alias("rating_label"))


def rating_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _codes(spark, data_dir).select(
        "rating_value", codes.rating_scale("rating_value").alias("satisfaction_rating")
    )


def rating_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _answers(spark, data_dir).select("id", ratings_text.rating_score("feedback").alias("rating_score"))


def nps_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _answers(spark, data_dir).select("id", ratings_text.nps_category("feedback").alias("nps_category"))


def flatten_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _contacts(spark, data_dir).select("id", flatten_tags("tags").alias("tags_text"))


def custom_fields_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _contacts(spark, data_dir).select("id", custom_fields_json("custom_fields").alias("custom_fields_json"))


# ---- DuckDB checks over views named like the tables ----

_FEEDBACK = "lower(feedback)"
_DIGITS = f"regexp_full_match({_FEEDBACK}, '[0-9]+')"

RESPONSE_HOURS_SQL = f"""WITH {CURRENT_TICKETS_CTE}
SELECT id, (epoch_us({iso_sql('updated_at')}) - epoch_us({iso_sql('created_at')})) / 3600000000.0 AS response_hours
FROM current_tickets"""

NORMALIZE_TIMESTAMPS_SQL = f"""WITH raw AS (
  SELECT DISTINCT unnest([created_at, updated_at, due_by, fr_due_by]) AS raw FROM tickets)
SELECT raw, {iso_sql('raw')} AS parsed FROM raw WHERE raw IS NOT NULL"""

STATUS_NAME_SQL = f"SELECT DISTINCT status, {codes.status_name_sql('status')} AS status_name FROM tickets WHERE status IS NOT NULL"

STATUS_CODE_SQL = f"""WITH n AS (SELECT DISTINCT {codes.status_name_sql('status')} AS n FROM tickets WHERE status IS NOT NULL),
v AS (SELECT DISTINCT unnest([n, upper(n), ' ' || n || ' ']) AS name FROM n)
SELECT name, CASE name {' '.join(f"WHEN '{v}' THEN {k}" for k, v in codes.STATUS_NAMES.items())} END AS code FROM v"""

RATING_VALUE_SQL = "SELECT DISTINCT ON (id) id, ratings['default_question'] AS rating_value FROM ratings"

RATING_LABEL_SQL = f"""SELECT DISTINCT ratings['default_question'] AS rating_value,
  {codes.rating_label_sql("ratings['default_question']")} AS rating_label
FROM ratings WHERE ratings['default_question'] IS NOT NULL"""

RATING_SCALE_SQL = f"""SELECT DISTINCT ratings['default_question'] AS rating_value,
  {codes.rating_scale_sql("ratings['default_question']")} AS satisfaction_rating
FROM ratings WHERE ratings['default_question'] IS NOT NULL"""

RATING_SCORE_SQL = f"""SELECT DISTINCT ON (id) id, CASE
  WHEN feedback IS NULL THEN NULL
  WHEN contains({_FEEDBACK}, 'dissatisfied') THEN 1.0
  WHEN contains({_FEEDBACK}, 'good') OR contains({_FEEDBACK}, 'satisfied') THEN 5.0
  WHEN contains({_FEEDBACK}, 'bad') THEN 1.0
  WHEN {_FEEDBACK} IN ('1', '2', '3', '4', '5') THEN CAST({_FEEDBACK} AS DOUBLE)
  WHEN {_DIGITS} THEN NULL
  WHEN contains({_FEEDBACK}, 'excellent') OR contains({_FEEDBACK}, 'great') THEN 5.0
  WHEN contains({_FEEDBACK}, 'poor') OR contains({_FEEDBACK}, 'terrible') THEN 1.0
  END AS rating_score
FROM ratings"""

NPS_CATEGORY_SQL = f"""WITH n AS (SELECT DISTINCT ON (id) id, CASE
  WHEN feedback IS NULL THEN NULL
  WHEN {_DIGITS} THEN CAST({_FEEDBACK} AS DOUBLE)
  WHEN contains({_FEEDBACK}, 'dissatisfied') THEN 1
  WHEN contains({_FEEDBACK}, 'good') OR contains({_FEEDBACK}, 'satisfied') OR contains({_FEEDBACK}, 'excellent')
       OR contains({_FEEDBACK}, 'great') THEN 5
  WHEN contains({_FEEDBACK}, 'bad') OR contains({_FEEDBACK}, 'poor') OR contains({_FEEDBACK}, 'terrible') THEN 1
  END AS n FROM ratings)
SELECT id, CASE WHEN n IS NULL THEN NULL WHEN n >= 4 THEN 'promoter' WHEN n <= 2 THEN 'detractor' ELSE 'passive' END AS nps_category
FROM n"""

FLATTEN_TAGS_SQL = """SELECT DISTINCT ON (id) id, array_to_string(tags, ', ') AS tags_text FROM contacts"""

CUSTOM_FIELDS_JSON_SQL = """SELECT DISTINCT ON (id) id, CAST(to_json(custom_fields) AS VARCHAR) AS custom_fields_json FROM contacts"""

PROCESS_CONTACTS_SQL = f"""SELECT DISTINCT ON (id) id, name, email, phone, mobile, company_id,
  {iso_sql('created_at')} AS created_at, {iso_sql('updated_at')} AS updated_at,
  array_to_string(tags, ', ') AS tags, CAST(to_json(custom_fields) AS VARCHAR) AS custom_fields
FROM contacts"""
