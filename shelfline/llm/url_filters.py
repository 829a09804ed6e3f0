"""URL filters: explicit host and path rules, and boosted trees for the URLs that no rule covers.

The trees learn from the URLs that rules do cover, by how a URL is written:
length, depth, digits, entropy, parameters, and how often URLs with its host's or
path's ends are blocked.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdicts by host and path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
         "com/de/": "block"}
TREES, DEPTH = 20, 4
#: Labelled URLs of average mix that each suffix counts besides its own.
PRIOR = 20
SUFFIXES = ["host_end", "section", "path_end"]
LEXICAL = ["length", "depth", "digit_share", "entropy", "parameters"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty without "://"."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it, and whose path begins the URL's; else null."""
    def fits(rule: str) -> Column:
        own, slash, rest = rule.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)), F.lit(None))


def _written(url: Column, path: Column) -> dict[str, Column]:
    size = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")),
                         lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    return {"length": F.length(url).cast("double"), "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
            "digit_share": F.regexp_count(url, F.lit("[0-9]")) / size,
            "entropy": F.aggregate(shares, F.lit(0.0), lambda sum, p: sum - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
            "parameters": F.regexp_count(url, F.lit("[?&][^&#]")).cast("double")}


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, page_id: str = "page_id",
                url: str = "url") -> DataFrame:
    """Judge the URL of each row of `pages`.

    Returns page_id, host, path, rule (null where none fits) and verdict (allow
    or block). Where no rule fits, the trees decide; unless rules both allow and
    block some URLs there is nothing to learn, and the URL is allowed. A null URL
    counts as empty. Repeated rows each come back; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = (pages.select(F.col(page_id).alias("page"), F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url"))
            .withColumn("host", host).withColumn("path", path)
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("string"))
            .withColumns(_written(F.col("url"), F.col("path")))
            .withColumn("host_end", F.substring_index("host", ".", -1))
            .withColumn("section", F.regexp_extract("path", "^/([^/]*)/", 1))
            .withColumn("path_end", F.regexp_extract("path", r"(/|\.[A-Za-z]+)?$", 0)))
    blocked = reduce(lambda c, r: c.when(F.col("rule") == r, float(rules[r] == "block")), rules, F.when(F.lit(False), 0.0))
    rows = rows.withColumn("blocked", blocked).checkpoint()
    labelled = rows.where(F.col("blocked").isNotNull())
    share, low, high = labelled.agg(F.avg("blocked"), F.min("blocked"), F.max("blocked")).first()
    verdict = F.lit("allow")
    if low != high:
        for name in SUFFIXES:
            known = labelled.groupBy(name).agg(
                ((F.sum("blocked") + PRIOR * share) / (F.count("*") + PRIOR)).alias(f"{name}_blocked"))
            rows = rows.join(known, name, "left").fillna(share, f"{name}_blocked")
        rows = VectorAssembler(inputCols=[*LEXICAL, *(f"{s}_blocked" for s in SUFFIXES)],
                               outputCol="features").transform(rows).checkpoint()
        trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=1)
        rows = trees.fit(rows.where(F.col("blocked").isNotNull())).transform(rows)
        verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    ruled = F.when(F.col("blocked") == 1, "block").when(F.col("blocked") == 0, "allow")
    return rows.select(F.col("page").alias(page_id), "host", "path", "rule", F.coalesce(ruled, verdict).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
