"""Judges web addresses: by rules for parts of sites, and by a learnt model where no rule fits.

A rule names a host and a path, such as ``example.org/shop/``. It fits an address whose
host is that host or lies below it, and whose path starts with the rule's path; the
longest rule that fits decides. All other addresses are judged by gradient-boosted trees
over what an address looks like: lengths, depth, share of digits, entropy, parameters, and
how often labelled hosts with the same ending were blocked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelens.llm.shared import saved

#: So many labelled addresses of each kind are learnt from at most; the choice depends on their hashes alone.
TRAINING_URLS = 10_000
#: An ending with few labelled hosts counts as if it had so many more with the usual share of blocked ones.
USUAL_HOSTS = 20.0
TREES, DEPTH, STEP = 20, 3, 0.3

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: After the first ``://``, the host goes up to ``/``, ``?``, ``#`` or the end, and the path up to ``?``, ``#`` or the end.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share", "hyphens", "entropy",
            "parameters", "suffix_blocked"]


def host_of(url: Column) -> Column:
    """The host, its letters A-Z in lower case; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, bool]) -> Column:
    """The longest of ``rules`` that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last one that is put around the others is tried first
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text).cast("double")
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    parts = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c != "", -share(c) * F.log2(share(c))).otherwise(0.0))
    return F.when(size > 0, F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)


def _shape(urls: DataFrame, url: str) -> DataFrame:
    """``urls`` with the features that need no labels, and the host's ending."""
    whole, host, path = F.coalesce(F.col(url), F.lit("")), host_of(F.col(url)), path_of(F.col(url))
    query = F.regexp_extract(whole, r"\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": F.length(whole), "host_length": F.length(host), "path_length": F.length(path),
        "host_depth": _count(host, "."), "path_depth": _count(path, "/"),
        "digit_share": F.length(F.regexp_replace(whole, "[^0-9]", "")) / F.greatest(F.length(whole), F.lit(1)),
        "hyphens": _count(host, "-"), "entropy": _entropy(host),
        "parameters": F.when(query != "", _count(query, "&") + 1).otherwise(0),
        "suffix": F.substring_index(host, ".", -1)})


class UrlModel:
    """Trees learnt from labelled addresses; see :func:`train`."""

    def __init__(self, trees: Model, suffixes: DataFrame, usual: float):
        self.trees, self.suffixes, self.usual = trees, suffixes, usual

    def features(self, urls: DataFrame, url: str) -> DataFrame:
        # One row for each ending of at most 2 * TRAINING_URLS hosts.
        known = _shape(urls, url).join(F.broadcast(self.suffixes), "suffix", "left").fillna(self.usual, ["suffix_blocked"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    def blocked(self, urls: DataFrame, url: str) -> DataFrame:
        """``urls`` with a column ``blocked``, true or false."""
        whole = urls.select(F.struct("*").alias("row"), F.col(url).alias("url"))  # names of features may be names of columns too
        return self.trees.transform(self.features(whole, "url")).select("row.*", (F.col("prediction") == 1).alias("blocked"))


def train(labelled: DataFrame) -> UrlModel | None:
    """Learns from ``labelled`` (``url``, ``blocked``); null in either column is no example.

    Each address counts once, and as blocked if any of its rows says so. Returns None
    unless there are examples of both kinds.
    """
    each = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url").agg(F.max(F.col("blocked").cast("int")).alias("label"))
    chosen = [each.where(F.col("label") == kind).orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS) for kind in (0, 1)]
    sample = saved(chosen[0].unionByName(chosen[1]), "labelled-urls")
    count, blocked = sample.agg(F.count("*"), F.sum("label")).first()
    if not blocked or blocked == count:
        return None
    usual = blocked / count
    shaped = saved(_shape(sample, "url"), "url-shapes")
    suffixes = saved(shaped.groupBy("suffix").agg(((F.sum("label") + USUAL_HOSTS * usual) / (F.count("*") + USUAL_HOSTS)).alias("suffix_blocked")),
                     "url-suffixes")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1)
    known = shaped.join(F.broadcast(suffixes), "suffix")
    return UrlModel(trees.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)), suffixes, usual)


def judge_urls(pages: DataFrame, rules: Mapping[str, bool], model: UrlModel | None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each ``url``.

    ``rules`` says for each rule whether it blocks. Without a model, addresses that no rule
    fits are allowed. Other columns are kept, except those named like the ones added;
    repeated rows each get their verdict, and a null address is judged like an empty one.
    """
    own = pages.drop("host", "path", "rule", "verdict", "blocked").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    own = own.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = model.blocked(own, "url") if model else own.withColumn("blocked", F.lit(False))
    by_rule = F.lit(None).cast("boolean")
    for rule, blocks in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(blocks)).otherwise(by_rule)
    return judged.withColumn("verdict", F.when(F.coalesce(by_rule, "blocked"), "block").otherwise("allow")).drop("blocked")
