"""Quality rules whose borderline cases are settled by the record of the document's host.

A document that breaks a base rule goes, and so does one with more than one symbol
in ten words, as menus and link bars have, or with mostly repeated lines.  One that
repeats fewer lines or has words of odd length is suspect, as good texts do so too:
it goes only if its host is known for failures.  For that, failures are counted by
host, the rates are drawn towards the rate of all hosts by a beta prior fitted to
their spread, and the verdict on the host is joined back to its documents.  A
document that breaks no rule stays, whatever its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.expressions import SPACE_CLASS, bound, shingles, words_of
from ticketlens.llm.tables import written

#: A failure rate, after shrinking, from which any host's suspect documents go.
HOST_LIMIT = 0.5
#: They also go from so many times the odds of failure of all hosts.
HOST_ODDS = 2


def _covered(windows: Column, size: int) -> Column:
    """How many words lie in those windows of ``size`` words whose value occurs more than once."""
    ranked = F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

    def repeated(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda x, i: F.coalesce(F.get(sorted_windows, i - 1)["value"] == x["value"], F.lit(False))
            | F.coalesce(F.get(sorted_windows, i + 1)["value"] == x["value"], F.lit(False)),
        )

    def steps(starts: Column) -> Column:
        step = F.transform(starts, lambda x, i: F.coalesce(F.least(x - F.get(starts, i - 1), F.lit(size)), F.lit(size)))
        return F.aggregate(step, F.lit(0), lambda total, own: total + own)

    starts = bound(ranked, lambda x: F.sort_array(F.transform(repeated(x), lambda w: w["at"])))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(bound(starts, steps))


def _measured(docs: DataFrame, host: str, carried: list[str]) -> DataFrame:
    """The ``carried`` columns as the struct ``row``, the host and the counts that the rules are stated on."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))
    words = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carried)).alias("row"),
        F.col(host).cast("string").alias("host"),
        F.coalesce(F.length(F.regexp_replace("text", f"[{SPACE_CLASS}]+", "")), F.lit(0)).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(lines, F.array().cast("array<string>")).alias("lines"),
        words_of(F.col("text")).alias("words"),
    )
    windows = words.withColumn("windows", shingles(F.col("words"), 3))
    return windows.select(
        "row",
        "host",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("windows"), 3).cast("long").alias("n_repeat_words"),
    )


def _flagged(measured: DataFrame) -> DataFrame:
    words, lines = F.col("n_words"), F.col("n_lines")
    base = (words < 50) | (100 * F.col("n_repeat_words") > 50 * words)
    clear = (10 * F.col("n_symbols") > words) | (10 * F.col("n_dup_lines") > 6 * lines)
    suspect = (10 * F.col("n_dup_lines") > 3 * lines) | ~F.col("word_chars").between(3 * words, 10 * words)
    return measured.withColumns({"base_failed": base, "clear": clear, "suspect": suspect})


def host_rates(flagged: DataFrame) -> DataFrame:
    """Documents, failures, the shrunken failure rate and its ``limit`` for each host; a null host is one host.

    A suspect document is itself a failure of its host.  The limit is raised by
    what that one adds to the rate, so that only the host's others speak against it.
    """
    failed = (F.col("base_failed") | F.col("clear") | F.col("suspect")).cast("long")
    hosts = written(flagged.groupBy("host").agg(F.count("suspect").alias("docs"), F.sum(failed).alias("failures")), "hosts")
    total = hosts.agg(
        F.sum("docs").alias("docs"),
        F.sum("failures").alias("failures"),
        F.count("docs").alias("hosts"),
        F.sum(F.col("failures") * F.col("failures") / F.col("docs")).alias("squares"),
    ).first()
    mean, strength = _prior(total.docs or 0, total.failures or 0, total.hosts, total.squares or 0.0)
    rate = (F.col("failures") + F.lit(mean * strength)) / (F.col("docs") + F.lit(strength))
    limit = min(HOST_LIMIT, HOST_ODDS * mean / (1 + (HOST_ODDS - 1) * mean))
    return hosts.withColumns({"rate": rate, "limit": limit + (1 - limit) / (F.col("docs") + F.lit(strength))})


def _prior(docs: int, failures: int, hosts: int, squares: float) -> tuple[float, float]:
    """Mean and weight, in documents, of the beta prior that fits the hosts' spread by its moments.

    Without a spread beyond that of equal hosts, the prior weighs as much as all documents.
    """
    if not docs or failures in (0, docs) or hosts < 2:
        return (failures / docs if docs else 0.0), max(float(docs), 1.0)
    mean = failures / docs
    noise = mean * (1 - mean)
    between = (squares - docs * mean * mean - (hosts - 1) * noise) / docs
    return mean, float(min(max(noise / between - 1, 1.0), docs)) if between > 0 else float(docs)


def _judged(docs: DataFrame, host: str, carried: list[str]) -> DataFrame:
    flagged = written(_flagged(_measured(docs, host, carried)), "measured")
    rates = host_rates(flagged).select(F.col("host").alias("of"), F.col("rate").alias("host_rate"), "limit")
    joined = flagged.join(rates, F.col("host").eqNullSafe(F.col("of")), "left")
    refused = F.col("base_failed") | F.col("clear") | (F.col("suspect") & (F.col("host_rate") >= F.col("limit")))
    return joined.withColumn("kept", ~refused)


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rules' measures and the verdict of each document.

    Needs ``doc_id``, ``text`` and the ``host`` column; others are ignored.  One
    row per input row, repeated rows included: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept``, then ``n_lines`` and ``host_rate``.  A null or
    blank text has no words and fails.  A null host counts as one host.  An
    empty table gives an empty one.
    """
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return _judged(docs, host, ["doc_id"]).select("row.doc_id", *columns, "n_lines", "host_rate")


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose verdict is to stay."""
    return _judged(docs, host, docs.columns).where("kept").select("row.*")
