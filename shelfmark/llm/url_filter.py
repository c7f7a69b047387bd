"""URL filter: rules first, gradient-boosted trees on lexical features for the rest.

Rules name a host (with its subdomains) and the start of a path; the longest rule that fits
decides.  Other URLs are judged by boosted trees over the URL's length, depth, digits, entropy,
parameters and the record of its host's suffix, trained from labelled URLs.  Everything runs in
Spark's own expressions and its machine-learning library; no Python touches the rows.

Defined results: a URL that is null or has no ``://`` has an empty host and path, fits no rule
and is judged by the trees like any other; repeated rows are judged alike; an empty table gives
an empty result.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import materialize

#: Host words that mark unwanted sites; they label URLs to learn from where no list of judged URLs is at hand.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "farm", "pills", "porn", "spam", "track", "warez")
#: Labelled URLs used per label, number and depth of the trees.
SAMPLE_PER_LABEL, TREES, DEPTH = 20_000, 10, 3
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "hyphens", "digit_ratio", "host_entropy", "parameters", "suffix_rate")


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters in bits; 0 for an empty one."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters)
    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))


def lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path and more) with the lexical features and the host's ``suffix``."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"), "path_length": F.length(path).cast("double"),
        "depth": count(path, "/[^/]"), "host_labels": count(host, r"[^.]+"), "hyphens": count(host, "-"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), "host_entropy": entropy(host),
        "parameters": count(url, r"[?&][^?&#=]+="), "suffix": F.substring_index(host, ".", -1)})


def label_by_words(urls: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """(url, label): 1 where the host has one of ``words`` between dots, hyphens or digits, else 0."""
    host, _ = split_url(F.col("url"))
    return urls.select("url", F.rlike(host, F.lit(rf"(^|[^a-z])({'|'.join(words)})([^a-z]|$)")).cast("double").alias("label"))


@dataclass
class UrlModel:
    """Fitted trees, the suffix record they were fitted with, and the rate of unknown suffixes."""

    trees: PipelineModel
    suffixes: DataFrame
    usual: float

    def features(self, urls: DataFrame) -> DataFrame:
        rated = lexical(urls).join(self.suffixes, "suffix", "left")
        return rated.withColumn("suffix_rate", F.coalesce("suffix_rate", F.lit(self.usual)))

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and more) with ``prediction``: 1.0 for unwanted."""
        return self.trees.transform(self.features(urls))


def fit(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL, seed: int = 3) -> UrlModel | None:
    """Fit on labelled URLs (url, label 0 or 1).

    The record of every suffix is counted over all of them; the trees learn from at most ``per_label``
    distinct ones of each label, and both labels weigh alike.  Returns None if there aren't URLs of
    both labels to learn from.
    """
    at = F.xxhash64("url", F.lit(seed))
    some = [labelled.where((F.col("label") == y) & F.col("url").isNotNull()).select("url", "label").distinct().orderBy(at).limit(per_label) for y in (0, 1)]
    host, path = split_url(F.col("url"))
    sample = materialize(some[0].unionByName(some[1]).withColumns({"host": host, "path": path}), "url-sample")
    counts = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    judged = labelled.where(F.col("label").isin(0, 1) & F.col("url").isNotNull()).select(F.substring_index(host, ".", -1).alias("suffix"), "label")
    records = materialize(judged.groupBy("suffix").agg(F.sum("label").alias("hits"), F.count("*").alias("urls")), "url-suffixes")
    usual = records.select(F.sum("hits") / F.sum("urls")).first()[0]
    suffixes = records.select("suffix", ((F.col("hits") + 10 * usual) / (F.col("urls") + 10)).alias("suffix_rate"))
    model = UrlModel(PipelineModel([]), suffixes, usual)
    weight = F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values())
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=seed, weightCol="weight", labelCol="label", cacheNodeIds=False)
    rows = assembler.transform(model.features(sample).withColumn("weight", weight)).select("features", "label", "weight").coalesce(4)
    model.trees = PipelineModel([assembler, trees.fit(rows)])
    return model


def filter_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's URL.

    Without URLs of both labels to learn from, URLs that no rule fits are allowed.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    model = fit(labelled)
    judged = model.judge(urls) if model else urls.withColumn("prediction", F.lit(0.0))
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))
