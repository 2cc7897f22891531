"""Score the quality of whole texts by pairwise ranking.

Every text is described by a few dozen shares: kinds of characters, distinct
words and lines, word and line lengths.  The Bradley-Terry model says that of
two texts the one with the higher score is preferred, with a probability that
is the logistic function of the difference.  Its weights are learned from all
pairs of a good and a poor text, by logistic loss on the differences of their
features.  Texts of nearly equal score meet the others as one group, so the work
grows with the number of texts, not of pairs.  The threshold is the quantile of
the scores below which the share of poor texts lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.languages import held_out_rows
from tidemark.llm.tables import read_corpus_table, written

RIDGE = 1e-3
ROUNDS = 15

_PUNCTUATION = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    threshold: float


def text_features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, and the variety and length of words and lines."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = [counts[48:58].sum(), counts[65:91].sum(), counts[97:123].sum(), counts[128:].sum(), counts[32], counts[10]]
    words, lines = data.split(), data.split(b"\n")
    variety = [len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines),
               np.log1p(len(data) / max(len(words), 1)), np.log1p(len(data) / len(lines)), np.log1p(len(words))]
    return np.concatenate([np.sqrt(np.concatenate([counts[_PUNCTUATION], kinds]) / max(len(data), 1)), variety])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [text_features(t.as_py()) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(features, pa.list_(pa.float64()))],
                                         names=["doc_id", "features"])


def describe_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every row of ``docs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(_describe, f"doc_id {id_type}, features array<double>"))


def _grouped(features: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of texts of one kind and nearly equal score, and their number, sum of scores and sums of features.

    Groups are a tenth of a point wide around 0 and wider far from it, where
    preferences are certain.  Those of good texts have odd numbers.
    """
    scores = features @ weights
    groups, members = np.unique(2 * np.rint(100 * np.arcsinh(scores / 10)).astype(np.int64) + good, return_inverse=True)
    order = np.argsort(members, kind="stable")
    rows = np.column_stack([np.ones(len(scores)), scores, features])[order]
    return groups, np.add.reduceat(rows, np.searchsorted(members[order], np.arange(len(groups))))


def _squares(features: np.ndarray, good: np.ndarray, weights: np.ndarray, curves: list) -> np.ndarray:
    """Sum of the products of features, each text weighted by the curve of its kind at its score."""
    scores = features @ weights
    share = np.where(good == 1, np.interp(scores, *curves[1]), np.interp(scores, *curves[0]))
    return (features * share[:, None]).T @ features


def _fit(width: int, grouped: Callable, squares: Callable) -> np.ndarray:
    """Weights of least loss over all pairs by Newton's method; ``grouped`` and ``squares`` add up over all texts."""
    weights = np.zeros(width)
    for _ in range(ROUNDS):
        groups, sums = grouped(weights)
        order = np.argsort(groups)
        poor, good = (sums[order][groups[order] % 2 == kind] for kind in (0, 1))
        pairs = good[:, 0].sum() * poor[:, 0].sum()
        good_scores, poor_scores = good[:, 1] / good[:, 0], poor[:, 1] / poor[:, 0]
        doubt = 1 / (1 + np.exp(np.clip(good_scores[:, None] - poor_scores, -30, 30)))
        slope = (doubt @ poor[:, 0]) @ good[:, 2:] - (good[:, 0] @ doubt) @ poor[:, 2:]
        bend = doubt * (1 - doubt)
        shared = good[:, 2:].T @ bend @ poor[:, 2:]
        own = squares(weights, [(poor_scores, good[:, 0] @ bend), (good_scores, bend @ poor[:, 0])])
        step = np.linalg.solve((own - shared - shared.T) / pairs + RIDGE * np.eye(width), slope / pairs - RIDGE * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_preferences(good: np.ndarray, poor: np.ndarray) -> QualityModel:
    """Weights under which good texts outrank poor ones, from features in memory; zero without texts of both kinds."""
    every = np.concatenate([good, poor])
    if not len(good) or not len(poor):
        return QualityModel(np.zeros(every.shape[1] if every.ndim == 2 else 0), 0.0)
    scale = every.std(axis=0) + 1e-6
    texts = (every - every.mean(axis=0)) / scale, np.repeat([1, 0], [len(good), len(poor)])
    weights = _fit(every.shape[1], lambda w: _grouped(*texts, w), lambda w, curves: _squares(*texts, w, curves)) / scale
    return QualityModel(weights, float(np.quantile(every @ weights, len(poor) / len(every))))


def _raw_score(weights: np.ndarray) -> Column:
    products = F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda a, x: a + x)


def learn_quality(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (``doc_id``, ``quality`` 1 or 0) of texts in ``described``.

    Null labels and labels of unknown texts are left out.  Tasks add up their
    texts; only sums for groups of texts leave them.
    """
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)").distinct()
    texts = written(described.join(marked, "doc_id").select("features", "quality"), "labelled_texts")
    width = len(text_features(""))
    of_each = [F.col("features")[i] for i in range(width)]
    count, good, *rest = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("quality"), F.lit(0)), *[F.avg(x) for x in of_each],
                                   *[F.stddev_pop(x) for x in of_each]).first()
    if good in (0, count):
        return QualityModel(np.zeros(width), 0.0)
    mean, scale = np.array(rest[:width]), np.array(rest[width:]) + 1e-6

    def scaled(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        features = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        return (features - mean) / scale, batch["quality"].to_numpy(zero_copy_only=False)

    sum_names = [f"sum_{i}" for i in range(width + 2)]

    def grouped(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    groups, sums = _grouped(*scaled(batch), weights)
                    yield pa.RecordBatch.from_arrays([pa.array(groups), *map(pa.array, sums.T)], names=["group", *sum_names])

        parts = texts.mapInArrow(add_up, "group long, " + ", ".join(f"{n} double" for n in sum_names))
        rows = np.array(parts.groupBy("group").agg(*[F.sum(n) for n in sum_names]).collect())
        return rows[:, 0].astype(np.int64), rows[:, 1:]

    def squares(weights: np.ndarray, curves: list) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum((_squares(*scaled(b), weights, curves) for b in batches), np.zeros((width, width)))
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["total"])

        return sum(np.array(r.total) for r in texts.mapInArrow(add_up, "total array<double>").collect()).reshape(width, width)

    weights = _fit(width, grouped, squares) / scale
    scores = texts.select(_raw_score(weights).alias("score"))
    share = 1 - good / count
    last_poor = scores.agg(F.percentile_approx("score", share, 100_000)).first()[0]
    first_good = scores.where(F.col("score") > last_poor).agg(F.min("score")).first()[0]
    between = 0.0 if first_good is None else (1 - share) * (first_good - last_poor)
    return QualityModel(weights, last_poor + between)


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up) to every row of ``described``.

    A null or empty text is scored like others, by its features.  If no texts of
    both kinds were labelled, every score is 0.5.
    """
    if not len(model.weights):
        score = F.lit(0.5)
    else:
        score = 1 / (1 + F.exp(F.lit(model.threshold) - _raw_score(model.weights)))
    return described.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark, source_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the ``labels`` of two thirds of them."""
    described = written(describe_texts(read_corpus_table(spark, source_dir, "documents")), "quality_features")
    labels = read_corpus_table(spark, source_dir, "labels").where(~held_out_rows(1, 3))
    scored = score_quality(described, learn_quality(described, labels))
    return scored.select("doc_id", held_out_rows(1, 3).alias("held_out"), "score", "predicted")
