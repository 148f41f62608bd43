"""Allows or blocks URLs by rules on hosts and paths, and by boosted trees where no rule fits.

The trees see only the URL: lengths, depth, the share of digits, entropy, parameters and
how often labelled URLs with the same suffix are blocked.  Those rates and the share of each
verdict come from all labelled URLs; the trees are trained on a bounded sample of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.tables import read
from reachwise.workspace import checkpointed

ALLOW, BLOCK = "allow", "block"
PAGE_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}


@dataclass(frozen=True)
class UrlSettings:
    """``sample`` bounds the labelled URLs that the trees are trained on, half of it for each verdict."""

    sample: int = 10_000
    trees: int = 20
    depth: int = 4
    seed: int = 7


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path starts ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _features(url: Column, host: Column, path: Column, suffix_rate: Column) -> Column:
    """Lexical measures of a URL as a vector."""
    length = F.greatest(F.char_length(url), F.lit(1))
    letters = F.split(url, "")
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + _information(url, c, length))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    counts = [F.char_length(url), F.char_length(host), F.char_length(path), F.regexp_count(host, F.lit(r"\.")), F.regexp_count(host, F.lit("-")), F.regexp_count(path, F.lit("/[^/]"))]
    counts += [F.regexp_count(url, F.lit("[0-9]")) / length, F.regexp_count(query, F.lit("[^&]+")), url.contains("#").cast("int"), url.startswith("https").cast("int"), entropy, suffix_rate]
    return array_to_vector(F.array(*(x.cast("double") for x in counts)))


def _information(url: Column, c: Column, length: Column) -> Column:
    share = (length - F.char_length(F.replace(url, c, F.lit("")))) / length
    return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)


def judged_urls(pages: DataFrame, rules: dict[str, str], settings: UrlSettings = UrlSettings()) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    URLs that a rule decides are the labelled ones; the trees judge the others.  If the rules
    leave only one verdict, the others get it too, and ``allow`` if no rule fits anywhere.
    A null URL has an empty host and path.  Repeated rows get the same answer.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("suffix", F.substring_index("host", ".", -1))
    ruled = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None).cast("string")
    rows = rows.withColumn("ruled", ruled)
    labelled = rows.where("ruled IS NOT NULL").withColumn("label", (F.col("ruled") == BLOCK).cast("double"))
    suffixes = checkpointed(labelled.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("n")), "suffixes")
    blocked, n = suffixes.agg(F.sum("blocked"), F.sum("n")).first()
    if not blocked or blocked == n:
        verdict = F.coalesce("ruled", F.lit(BLOCK if blocked else ALLOW))
        return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
    share = blocked / n
    # Rates of rare suffixes are drawn towards that of all.
    rates = suffixes.select(F.col("suffix").alias("of"), ((F.col("blocked") + 10 * share) / (F.col("n") + 10)).alias("rate"))

    def described(urls: DataFrame, *columns: str) -> DataFrame:
        features = _features(F.col("url"), F.col("host"), F.col("path"), F.coalesce("rate", F.lit(share)))
        return urls.join(rates, F.col("suffix") == F.col("of"), "left").select(*columns, features.alias("features"))

    # A rare verdict has its full part of the sample; weights give it back its share.
    distinct = labelled.select("url", "host", "path", "suffix", "label").distinct()
    parts = [distinct.where(F.col("label") == label).orderBy(F.xxhash64("url"), "url").limit(settings.sample // 2) for label in (0.0, 1.0)]
    sample = checkpointed(parts[0].unionByName(parts[1]), "labelled-urls")
    taken = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    sample = sample.withColumn("weight", F.when(F.col("label") == 1, share / taken[1.0]).otherwise((1 - share) / taken[0.0]) * sum(taken.values()))
    trees = GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, seed=settings.seed, maxBins=32, weightCol="weight").fit(described(sample, "label", "weight"))
    judged = trees.transform(described(rows, "page_id", "host", "path", "rule", "ruled"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)).alias("verdict"))


def pages_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the URL of every row of ``pages``."""
    return judged_urls(read(spark, data_dir, "pages"), PAGE_RULES)
