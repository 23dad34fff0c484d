"""Document quality from the text itself and from the site it comes from.

A classifier gives each document's own evidence.  Hosts and their paths get
posteriors from the documents they hold: a path with few documents leans on its
host, and a host with few documents on the whole corpus.  How strongly they lean is
estimated from how much hosts and paths really differ.  A document's verdict
combines its evidence with the posterior of its path, itself left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import Scratch

#: Words, and runs of other characters, are evidence of their own.
_PART = r"\p{L}+|[^\p{L}\s]+"


def _features(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_features``: which parts the whole lower-cased text has."""
    parts = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_PART), F.lit(0)))
    return HashingTF(binary=True, numFeatures=1 << 16, inputCol="_parts", outputCol="_features") \
        .transform(rows.withColumn("_parts", parts)).drop("_parts")


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model and the share of good rows that it learned from."""

    model: LogisticRegressionModel | None
    base_rate: float

    def evidence(self, rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with the probability of a good text in ``column``."""
        if self.model is None:
            return rows.withColumn(column, F.lit(self.base_rate))
        scored = self.model.setFeaturesCol("_features").setProbabilityCol("_both") \
            .setPredictionCol("").setRawPredictionCol("").transform(_features(rows))
        return scored.withColumn(column, vector_to_array("_both")[1]).drop("_both", "_features")


def fit_classifier(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> TextClassifier:
    """A classifier from the documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``good``) names.

    About ``max_rows`` labels are used, chosen by a hash of the id; that bounds what is
    broadcast to find their documents.  Labels without an id or a verdict are left out.
    With only one kind of label, or none, every text gets the share of good ones (0.5 if
    there are none).
    """
    labels = labels.select("doc_id", F.col("good").cast("double").alias("good")).dropna().dropDuplicates(["doc_id"])
    rows, good = labels.agg(F.count("*"), F.sum("good")).first()
    if not rows or good in (0, rows):
        return TextClassifier(None, good / rows if rows else 0.5)
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < max_rows / rows * 1_000_000)
    sample = _features(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")) \
        .select("good", "_features").repartition(8).persist()
    if sample.select("good").distinct().count() < 2:
        return TextClassifier(None, good / rows)
    # The penalty keeps only the few parts that tell good from bad.
    model = LogisticRegression(featuresCol="_features", labelCol="good", regParam=0.004, elasticNetParam=1.0,
                               maxIter=40).fit(sample)
    sample.unpersist()
    return TextClassifier(model, good / rows)


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, around: Column) -> float:
    """How many documents the prior of ``groups`` (``n``, ``good``) is worth.

    Compares how far group means lie from ``around`` with what chance alone would give.
    """
    mean = F.col("good") / F.col("n")
    chance = around * (1 - around)
    spread, noise, scale = groups.agg(
        F.sum(F.col("n") * (mean - around) ** 2) / F.sum("n"), F.sum(chance) / F.sum("n"),
        F.sum(F.col("n") * chance) / F.sum("n")).first()
    if spread is None:
        return 1.0
    return min(1e6, max(1.0, scale / max(spread - noise, 1e-9) - 1))


def combine_with_sites(scored: DataFrame, base_rate: float) -> DataFrame:
    """``scored`` (``host``, ``path``, ``evidence``) with ``site_prior`` and ``quality``, both from 0 to 1.

    ``site_prior`` is the posterior of the document's path without the document.  Null
    hosts and paths are groups of their own.  Sites are counted by partial aggregates;
    only five numbers reach the driver.
    """
    scored = scored.withColumn("_host", F.to_json(F.struct("host"))) \
        .withColumn("_path", F.to_json(F.struct("host", "path"))) \
        .withColumn("evidence", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("evidence"))))
    paths = scored.groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or base_rate
    host_strength = _strength(hosts, F.lit(overall))
    hosts = hosts.withColumn("host_prior", (F.col("good") + host_strength * overall) / (F.col("n") + host_strength))
    paths = paths.join(hosts.select("_host", "host_prior"), "_host")
    path_strength = _strength(paths, F.col("host_prior"))
    prior = (F.col("good") - F.col("evidence") + path_strength * F.col("host_prior")) \
        / (F.col("n") - 1 + path_strength)
    combined = _odds(F.col("evidence")) - _odds(F.lit(min(0.999, max(0.001, base_rate)))) + _odds(F.col("site_prior"))
    return scored.join(paths.drop("_host"), "_path") \
        .withColumn("site_prior", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), prior))) \
        .withColumn("quality", 1 / (1 + F.exp(-combined))) \
        .drop("_host", "_path", "n", "good", "host_prior")


def judge_quality(documents: DataFrame, labels: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """``doc_id``, ``host``, ``path``, ``evidence``, ``site_prior``, ``quality`` and ``kept`` for each document.

    Needs ``doc_id``, ``text``, ``host`` and ``path`` of ``documents``, and ``doc_id`` and
    ``good`` of ``labels``.  A null text counts as empty.  Repeated rows are judged each
    on its own.  ``kept``: ``quality`` is ``min_quality`` or more.
    """
    classifier = fit_classifier(documents, labels)
    scored = Scratch(documents.sparkSession, "quality").store("evidence", classifier.evidence(
        documents.select("doc_id", "text", "host", "path"), "evidence").drop("text"))
    return combine_with_sites(scored, classifier.base_rate) \
        .withColumn("kept", F.col("quality") >= min_quality)
