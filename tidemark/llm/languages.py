"""Languages of whole texts, as mixtures inferred from letter sequences.

Learning counts, for each language, how often each hashed sequence of three
bytes occurs in all labelled texts.  For a text, expectation-maximisation
estimates which shares of the languages explain its sequences best.  A language
joins the text's set only if that raises the likelihood by more than a penalty.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table

UNDETERMINED = "und"
BUCKETS = 1 << 13
ROUNDS = 12
#: Log-likelihood that another language must add: this much, and this much for each sequence of the text.
PENALTY, PENALTY_EACH = 5.0, 0.02

_SPACES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their shares of the texts learned from, and a row of sequence frequencies for each."""

    names: list[str]
    shares: np.ndarray
    frequencies: np.ndarray


def sequence_counts(text: str) -> np.ndarray:
    """How often each hashed sequence of three bytes occurs; anything but letters counts as space."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_SPACES) + b" ", np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435769)
    counts = np.bincount(codes >> np.uint32(19), minlength=BUCKETS)
    counts[_BLANK] = 0
    return counts


_BLANK = int((0x202020 * 2654435769 % 2**32) >> 19)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            total = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            total[:-1] += sequence_counts(text.as_py())
            total[-1] += 1
    for lang, total in totals.items():
        buckets = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(buckets), pa.string()), pa.array(buckets, pa.int32()),
                                          pa.array(total[buckets])], names=["lang", "bucket", "count"])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (``text``, ``lang``); rows with a null in either are left out.

    Only the counts reach the driver: at most one number for each language and
    hash bucket.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    counts = (rows.mapInArrow(_count, "lang string, bucket int, count long")
              .groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.zeros((len(names), BUCKETS + 1))
    table[np.searchsorted(names, counts["lang"].to_numpy(str)) if names else [], counts["bucket"]] = counts["count"]
    smooth = table[:, :-1] + 0.5
    return LanguageModel(names, table[:, -1] / max(table[:, -1].sum(), 1), smooth / smooth.sum(axis=1, keepdims=True))


def _shares(counts: np.ndarray, likelihoods: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages by expectation-maximisation, and their log-likelihood."""
    shares, total = start / start.sum(), counts.sum()
    for _ in range(ROUNDS):
        shares = shares * (likelihoods.T @ (counts / (likelihoods @ shares))) / total
    return shares, float(counts @ np.log(likelihoods @ shares))


def language_mixture(text: str | None, model: LanguageModel) -> dict[str, float]:
    """Shares of the languages in a text's set, the largest first; empty for a text without letters."""
    if not text or not model.names or not any(map(str.isalpha, text)):
        return {}
    counts = sequence_counts(text)
    seen = np.flatnonzero(counts)
    counts, likelihoods = counts[seen], model.frequencies[:, seen].T
    alone = counts @ np.log(likelihoods) + np.log(model.shares)
    chosen = [int(np.argmax(alone))]
    shares, best = np.ones(1), float(alone[chosen[0]] - np.log(model.shares[chosen[0]]))
    penalty = PENALTY + PENALTY_EACH * counts.sum()
    everything, most = _shares(counts, likelihoods, model.shares)
    for other in np.argsort(-everything, kind="stable").tolist():
        if most - best <= penalty:  # no further language can add enough
            break
        if other not in chosen:
            tried, reached = _shares(counts, likelihoods[:, [*chosen, other]], np.ones(len(chosen) + 1))
            if reached - best > penalty:
                chosen, shares, best = [*chosen, other], tried, reached
    order = np.argsort(-shares, kind="stable")
    return {model.names[chosen[i]]: float(shares[i]) for i in order}


def _identify(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
    for batch in batches:
        found = [language_mixture(t.as_py(), shared.value) for t in batch["text"]]
        mixtures = [[{"lang": k, "share": v} for k, v in mixture.items()] for mixture in found]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mixtures, kind)], names=[*batch.schema.names, "languages"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``languages``, ``lang_pred`` and ``score`` to every row of ``docs`` (with ``text``).

    ``languages`` lists the text's languages with their shares, the largest first;
    ``lang_pred`` and ``score`` are the first of them.  A null text, and one without
    a letter, has none: ``lang_pred`` is ``und`` and ``score`` 0.  So have all texts
    if the model has learned no language.  Columns of the added names are
    replaced; others and repeated rows stay.  An empty table gives no rows.
    """
    rows = docs.drop("languages", "lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = rows.mapInArrow(functools.partial(_identify, shared=shared),
                            f"{schema}, languages array<struct<lang string, share double>>")
    first = F.get("languages", F.lit(0))
    return found.withColumns({"lang_pred": F.coalesce(first["lang"], F.lit(UNDETERMINED)),
                              "score": F.least(F.coalesce(first["share"], F.lit(0.0)), F.lit(1.0))})


def held_out_rows(remainder: int, parts: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to the part of the rows that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == remainder, F.lit(False))


def document_languages(spark, source_dir: str) -> DataFrame:
    """Language of all ``documents``, learned from three quarters of them."""
    docs = read_corpus_table(spark, source_dir, "documents")
    held_out = held_out_rows(2, 4)
    model = learn_languages(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
