"""Rules on words, symbols and repetition, and a verdict on each host.

Five counts per document come from built-in functions alone.  A document fails by itself
if it has few words or repeats itself.  The failures of a host are then summed, its
failure rate is shrunk towards that of all hosts with a beta prior fitted to the hosts'
rates, and documents of a host that mostly fails go too.  A host with few documents so
needs more than bad luck to be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.tables import once, read
from reachwise.workspace import checkpointed

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS, MOST_REPEATED, WORST_RATE = 10, 20, 0.5


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _repeated(windows: Column) -> Column:
    """How many words lie in a five-word window that occurs at least twice.

    Sorting the windows with their positions puts equal ones side by side; each repeated
    position then adds the words up to the next repeated one, five at most.
    """

    def twice(placed: Column) -> Column:
        pairs = F.zip_with(placed, F.slice(placed, 2, F.size(placed)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))

    def words(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.coalesce(F.least(F.lit(5), b - a), F.lit(5)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return once(once(placed, twice), words)


def rule_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``rules``: the counts, and whether the document fails by itself.

    A null text counts as an empty one.
    """
    names = [c for c in docs.columns if c != "rules"]
    rows = docs.select(F.struct(*(docs[c] for c in names)).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    rows = rows.withColumn("words", F.array_remove(F.split("body", BLANKS), "")).withColumn("lines", _lines(F.col("body")))
    starts = F.slice("words", 1, F.greatest(F.size("words") - 4, F.lit(0)))
    rows = rows.withColumn("windows", F.transform(starts, lambda _, i: F.xxhash64(F.slice("words", i + 1, 5))))
    rows = rows.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0).cast("bigint")).otherwise(_repeated(F.col("windows"))).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("row.*", F.struct(*counts, failed.alias("base_failed")).alias("rules"))


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """``host, documents, failures, rate``: each host's failure rate under a fitted beta prior.

    The prior has the mean of all documents and the spread of the hosts' own rates that
    chance doesn't explain.  Documents without a host form one of their own.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("documents"), F.sum(F.col("rules.base_failed").cast("bigint")).alias("failures"))
    hosts = checkpointed(hosts, "hosts")
    rate = F.col("failures") / F.col("documents")
    mean, hosts_n, documents = hosts.agg(F.sum("failures") / F.sum("documents"), F.count("*"), F.sum("documents")).first()
    mean = mean or 0.0
    seen = hosts.agg(F.sum(F.col("documents") * (rate - mean) ** 2) / F.greatest(F.sum("documents"), F.lit(1))).first()[0] or 0.0
    chance = mean * (1 - mean)
    # Method of moments: the variance between hosts is chance / (strength + 1).
    between = max(seen - chance * (hosts_n or 0) / max(documents or 0, 1), 1e-4)
    strength = min(max(chance / between - 1, 2.0), 1000.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def _verdicts(judged: DataFrame, host: str) -> DataFrame:
    """``judged`` with a column ``kept``."""
    bad = host_rates(judged, host).where(F.col("rate") > WORST_RATE).select(F.col("host").alias("rejected_host"), F.lit(True).alias("rejected"))
    joined = judged.join(checkpointed(bad, "bad-hosts"), F.col(host).eqNullSafe(F.col("rejected_host")), "left")
    return joined.select(*judged.columns, (~F.col("rules.base_failed") & F.col("rejected").isNull()).alias("kept"))


def passing_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass by themselves and whose host passes, all columns as they are.

    An empty table gives an empty result; documents with a null host are judged together.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    judged = checkpointed(rule_counts(rows, "row.text"), "judged")
    return _verdicts(judged, f"row.{host}").where("kept").select("row.*")


def documents_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and verdicts for every row of ``documents``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    judged = checkpointed(rule_counts(docs).select("doc_id", "source", "rules"), "rule-counts")
    return _verdicts(judged, "source").select("doc_id", "rules.*", "kept")
