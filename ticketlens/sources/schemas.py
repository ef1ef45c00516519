"""Declared schemas of the landed help-desk entities.

Every reader uses these instead of inferring a schema, so that a page with a
missing field or an all-null column still yields the same table.
"""

from pyspark.sql import types as T

CONVERSATION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("incoming", T.BooleanType()),
        T.StructField("private", T.BooleanType()),
        T.StructField("body_text", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

REQUESTER = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("mobile", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

TICKETS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("due_by", T.StringType()),
        T.StructField("fr_due_by", T.StringType()),
        T.StructField("requester_id", T.LongType()),
        T.StructField("responder_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("custom_fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

TICKET_DETAILS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("description_text", T.StringType()),
        T.StructField("requester", REQUESTER),
        T.StructField("conversations", T.ArrayType(CONVERSATION)),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("survey_id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("agent_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("ratings", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("feedback", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

CONTACTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("mobile", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("custom_fields", T.MapType(T.StringType(), T.StringType())),
    ]
)

AGENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("available", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

PRODUCT_SALES = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("sales", T.LongType()),
    ]
)

KPI_HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]
)

SENTIMENT_EXAMPLES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

STATUS_CHANGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("agent_id", T.LongType()),
        T.StructField("changed_at", T.StringType()),
    ]
)

BY_NAME = {
    "tickets": TICKETS,
    "ticket_details": TICKET_DETAILS,
    "ratings": RATINGS,
    "contacts": CONTACTS,
    "agents": AGENTS,
    "product_sales": PRODUCT_SALES,
    "kpi_history": KPI_HISTORY,
    "sentiment_examples": SENTIMENT_EXAMPLES,
    "status_changes": STATUS_CHANGES,
}
