"""URL filter: rules decide where they fit; gradient-boosted trees on lexical features judge the other URLs.

The trees learn from the URLs that rules decide. They see a URL's length, depth, share of digits,
entropy and number of parameters, and how often rules block URLs that share its host's suffix,
its first folder or its file suffix.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.frames import spread_sample

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Decided URLs that the trees learn from. The suffix statistics count all of them, in a table of fixed size.
SAMPLE, BUCKETS = 20_000, 1 << 12
ENDINGS = ("zone", "site", "folder", "file")


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


class Model(NamedTuple):
    """`rates`: (bucket, rate), the share of blocked URLs for each ending; no trees if nothing was decided."""

    rates: DataFrame
    trees: GBTClassificationModel | None


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without `://`, as for a null URL."""
    rest = F.expr(f"if(contains(`{url}`, '://'), substring(`{url}`, locate('://', `{url}`) + 3), '')")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: list[Rule], host: str = "host", path: str = "path") -> Column:
    """The number of the longest rule whose host is the URL's or above it and whose path begins the URL's; else null."""
    longest = sorted(range(len(rules)), key=lambda i: (-len(rules[i].host + rules[i].path), i))
    fits = lambda r: F.concat(F.lit("."), F.col(host)).endswith(f".{r.host}") & F.col(path).startswith(r.path)
    return F.coalesce(*(F.when(fits(rules[i]), F.lit(i)) for i in longest), F.lit(None).cast("int"))


def _endings() -> list[Column]:
    """Buckets for the host's last and last two labels, the path's first folder and its file suffix."""
    values = [F.substring_index("host", ".", -1), F.substring_index("host", ".", -2), F.regexp_extract("path", r"^/([^/]*)/", 1), F.regexp_extract("path", r"\.([^./]*)$", 1)]
    return [(F.pmod(F.xxhash64(v), F.lit(BUCKETS)) * len(values) + i).alias(f"_{name}") for i, (name, v) in enumerate(zip(ENDINGS, values))]


def _entropy(text: str) -> Column:
    """Bits per character of a text's character frequencies."""
    share = lambda c: (F.length(text) - F.length(F.replace(F.col(text), c, F.lit("")))) / F.length(text)
    signs = F.when(F.length(text) > 0, F.array_distinct(F.split(text, "")))
    return F.aggregate(signs, F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))


def _features(urls: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds `features`. The table of rates has a fixed size, so it is broadcast whatever the number of URLs."""
    for name in ENDINGS:
        urls = urls.join(F.broadcast(rates.select(F.col("bucket").alias(f"_{name}"), F.col("rate").alias(f"{name}_rate"))), f"_{name}", "left")
    size = F.greatest(F.length("url"), F.lit(1))
    count = lambda c, signs: F.length(c) - F.length(F.translate(c, signs, ""))
    measures = [
        size, F.length("host"), count("path", "/"), count("host", "."), count("url", "0123456789") / size, count("url", "-_%"),
        F.coalesce(_entropy("url"), F.lit(0.0)), F.when(F.contains("url", F.lit("?")), 1 + count("url", "&;")).otherwise(0),
        *(F.coalesce(f"{name}_rate", F.lit(0.5)) for name in ENDINGS),
    ]
    return urls.withColumn("features", array_to_vector(F.array(*(m.cast("double") for m in measures))))


def decided(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, url, host, path, number): every row's URL, taken apart, and the number of its rule."""
    host, path = split_url(url)
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), F.coalesce(url, F.lit("")).alias("url"))
    return rows.withColumn("number", fitting_rule(rules)).select("*", *_endings())


def train(urls: DataFrame, rules: list[Rule], rows: int = SAMPLE, trees: int = 20, depth: int = 4) -> Model:
    """Learns from the URLs that a rule decides.

    One half of them, by key, gives the rates and about `rows` of the other half grow the trees, so
    that a rare suffix doesn't tell the trees the verdict on its own URL.
    """
    blocked = F.get(F.array(*(F.lit(float(r.verdict == "block")) for r in rules)), F.col("number"))
    known = urls.where("number is not null").withColumns({"label": blocked, "half": F.pmod(F.xxhash64("key"), F.lit(2))})
    buckets = known.where("half = 0").select("label", F.explode(F.array(*(f"_{name}" for name in ENDINGS))).alias("bucket"))
    rates = buckets.groupBy("bucket").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("rate")).toPandas()  # fixed size
    rates = urls.sparkSession.createDataFrame(rates, "bucket long, rate double")
    sample = _features(spread_sample(known.where("half = 1"), "key", rows), rates).select("label", "features")
    if sample.isEmpty():
        return Model(rates, None)
    return Model(rates, GBTClassifier(maxIter=trees, maxDepth=depth, seed=12).fit(sample.repartition(4)))


def judge(urls: DataFrame, rules: list[Rule], model: Model) -> DataFrame:
    """(key, host, path, rule, verdict, score): `score` is the trees' probability that the URL is to be blocked.

    Without a fitting rule a URL is blocked from a score of one half on. A model that had nothing to
    learn from gives 0. Every row gets a verdict, null and broken URLs and repeated rows too.
    """
    if model.trees:
        scored = model.trees.transform(_features(urls, model.rates)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = urls.withColumn("score", F.lit(0.0))
    of = lambda values: F.get(F.array(*map(F.lit, values)), F.col("number"))
    verdict = F.coalesce(of([r.verdict for r in rules]), F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select("key", "host", "path", of([r.host + r.path for r in rules]).alias("rule"), verdict.alias("verdict"), "score")
