"""Document quality by co-training on two views.

One classifier sees only a text's content, in measures that don't depend on its
length; the other sees only page metadata: language, source and stated length.
In every round each labels the documents it is surest of, among all without a
label, for the other to learn from. Afterwards both are calibrated on labelled
rows that neither has learned from, and a last logistic curve combines them into
one score for every document.

Texts are read once, to write both views of every document. All later steps,
fitting included, are Spark jobs over those short rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.store import bound_batches, fold_of, read_table, written

VIEWS = ("content", "metadata")
ROUNDS = 5
TAUGHT = 0.04  # share of the unlabelled documents by which the labels that a view gives grow in a round
SURE = 0.95  # probability that a taught label must have
METADATA_SLOTS = 128  # sources and languages share hashed slots, so their number is no limit
WORD_BLOCK = 50  # words among which repetition is counted, so that long texts don't seem more repetitive


def content_measures(texts: pd.Series) -> np.ndarray:
    """Shares of signs, digits, capitals, repeated words and repeated lines, and words per character."""
    rows = []
    for t in texts:
        words, lines, n = t.split(), t.split("\n"), len(t) + 1
        k = len(words) + 1
        signs = sum(map(t.count, "#*$%&|<>{}!\\"))
        digits = sum(map(t.count, "0123456789"))
        doubled = sum(a == b for a, b in zip(words, words[1:]))
        distinct = sum(len(set(words[i : i + WORD_BLOCK])) for i in range(0, len(words), WORD_BLOCK))
        rows.append(
            (signs / n, digits / n, sum(map(str.isupper, words)) / k, doubled / k, (len(words) - distinct) / k, 1 - len(set(lines)) / len(lines), k / n)
        )
    x = np.array(rows, float).reshape(-1, 7)
    return np.hstack([np.sqrt(x), x])


def quality_views(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the vectors ``content`` and ``metadata`` of every row.

    A null text counts as empty, and a null length as 0. A null language or
    source is a value of its own.
    """
    bound_batches(docs)

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(content_measures(texts)), dtype=object)

    length = F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)))
    rows = docs.select(
        "doc_id", array_to_vector(measured(F.coalesce("text", F.lit("")))).alias("content"),
        "source", "lang", length.alias("length"), (length * length).alias("length_squared"),
    )
    named = FeatureHasher(inputCols=["source", "lang"], outputCol="named", numFeatures=METADATA_SLOTS).transform(rows)
    joined = VectorAssembler(inputCols=["named", "length", "length_squared"], outputCol="metadata").transform(named)
    return joined.select("doc_id", *VIEWS)


def _fit(rows: DataFrame, features: str, ridge: float = 0.001) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol=features, labelCol="label", weightCol="weight", regParam=ridge, maxIter=25, tol=1e-4,
        rawPredictionCol="raw", probabilityCol="", predictionCol="",
    ).fit(rows)


def _with_logit(rows: DataFrame, model: LogisticRegressionModel, into: str) -> DataFrame:
    return model.transform(rows).withColumn(into, vector_to_array("raw")[1]).drop("raw")


def _probability(logit: str) -> F.Column:
    return 1 / (1 + F.exp(-F.col(logit)))


def _taught(free: DataFrame, teacher: str, model: LogisticRegressionModel, share: float, good: float) -> DataFrame:
    """The documents that ``teacher`` is surest of, up to about ``share`` of all, with their labels."""
    told = _with_logit(free, model, "logit").withColumn("p", _probability("logit"))
    low, high = told.approxQuantile("p", [share * (1 - good), 1 - share * good], 0.001) or (0.0, 1.0)
    label = F.when(F.col("p") >= max(high, SURE), 1.0).when(F.col("p") <= min(low, 1 - SURE), 0.0)
    return told.select(*VIEWS, label.alias("label")).where("label is not null")


@dataclass
class QualityModel:
    views: dict[str, LogisticRegressionModel]
    curves: dict[str, LogisticRegressionModel]
    combined: LogisticRegressionModel


def _calibrated(rows: DataFrame, views: dict[str, LogisticRegressionModel], curves: dict[str, LogisticRegressionModel]) -> DataFrame:
    """Add the calibrated logit of each view, and both as the vector ``logits``."""
    for name, model in views.items():
        rows = _with_logit(rows, model, f"{name}_logit")
        if name in curves:
            single = rows.withColumn("logits", array_to_vector(F.array(f"{name}_logit")))
            rows = _with_logit(single, curves[name], f"{name}_logit").drop("logits")
    return rows.withColumn("logits", array_to_vector(F.array(*[f"{name}_logit" for name in views])))


def fit_quality(views: DataFrame, labels: DataFrame, label: str = "quality", rounds: int = ROUNDS) -> QualityModel | None:
    """Learn from every labelled document and from what the views teach each other about all others.

    A document labelled more than once is good if any of its labels says so.
    Taught labels together weigh no more than the given ones, whatever their
    number. Returns None unless both labels occur among the rows to learn from
    and among those to calibrate on.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg((F.max(label) > 0).cast("double").alias("label"))
    rows = written(views.join(known, "doc_id", "left").withColumn("weight", F.lit(1.0)), "quality-rows")
    tests = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    given = rows.where("label is not null")
    learned, held, free = given.where(~tests), given.where(tests), rows.where("label is null").select(*VIEWS)
    sizes = given.groupBy(tests.alias("held"), "label").count().collect()  # four rows at most
    if len(sizes) < 4:
        return None
    number = sum(r["count"] for r in sizes if not r["held"])
    good = sum(r["count"] for r in sizes if not r["held"] and r["label"] == 1) / number

    models = {name: _fit(learned, name) for name in VIEWS}
    for step in range(1, rounds + 1):
        before = dict(models)
        for pupil, teacher in (VIEWS, VIEWS[::-1]):
            told = _taught(free, teacher, before[teacher], TAUGHT * step, good)
            weight = min(1.0, number / max(1, told.count()))
            models[pupil] = _fit(learned.select(*VIEWS, "label", "weight").unionByName(told.withColumn("weight", F.lit(weight))), pupil)
    curves = {name: _fit(_calibrated(held, {name: models[name]}, {}), "logits") for name in VIEWS}
    return QualityModel(models, curves, _fit(_calibrated(held, models, curves), "logits"))


def score_quality(views: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """``doc_id``, both views' scores, ``score`` and ``kept`` of every row of ``quality_views``.

    Scores are probabilities of good quality. Without a model nothing is known
    against any document: all scores are 1.
    """
    scores = [f"{name}_score" for name in VIEWS]
    if model is None:
        scored = views.select("doc_id", *[F.lit(1.0).alias(c) for c in (*scores, "score")])
    else:
        both = _with_logit(_calibrated(views, model.views, model.curves), model.combined, "logit")
        scored = both.select("doc_id", *[_probability(f"{name}_logit").alias(f"{name}_score") for name in VIEWS], _probability("logit").alias("score"))
    return scored.withColumn("kept", F.col("score") >= least)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    labels = read_table(spark, data_dir, "labels").where(fold_of("doc_id", 5) != 0)
    views = written(quality_views(docs), "quality-views")
    return score_quality(views, fit_quality(views, labels)).withColumn("held_out", fold_of("doc_id", 5) == 0)
