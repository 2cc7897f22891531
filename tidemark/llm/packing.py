"""Pack documents into fixed-length token sequences along a space-filling curve.

1. Every text is tokenised once.  Its token counts, hashed to a fixed number of
   buckets, form a unit vector; a fixed random projection takes that vector to
   three dimensions, and the Hilbert index of the resulting cell is the
   document's place on the curve.  Similar documents get nearby places.
2. The documents are range-sorted by place, so each task holds one stretch of
   the curve in order.
3. Each task lays its documents end to end and cuts every ``length`` tokens.
   What is left at the end of a stretch is cut into powers of two, which
   trainers with bucketed lengths take without padding.

A place ends in a few bits of the document's own hash.  Copies, which share a
cell, are thereby spread over many places and so over many tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, written
from tidemark.llm.tokens import WordTokenizer

DIMENSIONS = 3
CELL_BITS = 11
SPREAD_BITS = 8
#: Sequences that one stretch can number; at 4,096 tokens each, 17 billion tokens.
SEQUENCE_BITS = 63 - DIMENSIONS * CELL_BITS - SPREAD_BITS
HASH_BUCKETS = 1024

PIECE_SCHEMA = ("sequence_id long, offset long, doc_id {id}, start long, length long, "
                "doc_tokens long, token_ids binary")


@functools.cache
def _projection() -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each id, and the random projection of the buckets."""
    draw = np.random.default_rng(20240229)
    return draw.integers(0, HASH_BUCKETS, 1 << 16), draw.standard_normal((HASH_BUCKETS, DIMENSIONS))


def curve_cells(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert index of each document, given its token ids."""
    buckets, directions = _projection()
    points = np.zeros((len(documents), DIMENSIONS))
    for i, ids in enumerate(documents):
        vector = np.sqrt(np.bincount(buckets[ids], minlength=HASH_BUCKETS))
        points[i] = vector @ directions / max(np.sqrt(len(ids)), 1)
    # Coordinates are about standard normal; the logistic curve spreads them over the cells.
    side = 1 << CELL_BITS
    return hilbert_index((side / (1 + np.exp(-1.702 * points))).astype(np.int64).clip(0, side - 1), CELL_BITS)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below ``2 ** bits``."""
    x = cells.T.copy()
    high = 1 << (bits - 1)
    step = high
    while step > 1:  # undo the rotations and reflections of each level
        low = step - 1
        for axis in x:
            flip = (axis & step) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    step = high
    while step > 1:
        turn ^= np.where((x[-1] & step) != 0, step - 1, 0)
        step >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


def _tokenise(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(tokenizer_path)
    end = np.array([end_id], "<u2").tobytes()
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            ids = [tokenizer.encode(t or b"") + end for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["spread"], pa.array(curve_cells([np.frombuffer(b, "<u2") for b in ids])),
                 pa.array(ids, pa.binary())], names=["doc_id", "spread", "cell", "ids"])


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """Kept between the tasks of a worker, with the words it knows."""
    return WordTokenizer(path)


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """``doc_id``, ``place`` on the curve, ``tie`` and token ``ids`` (unsigned 16-bit, with ``end_id``)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"),
                        F.xxhash64("doc_id", "text").alias("spread"))
            .mapInArrow(functools.partial(_tokenise, tokenizer_path=tokenizer_path, end_id=end_id),
                        f"doc_id {id_type}, spread long, cell long, ids binary"))
    place = F.shiftleft("cell", SPREAD_BITS) + F.col("spread").bitwiseAND((1 << SPREAD_BITS) - 1)
    return rows.select("doc_id", place.alias("place"), F.col("spread").alias("tie"), "ids")


class _Stretch:
    """Cuts the documents of one stretch of the curve into sequences."""

    def __init__(self, length: int, first_place: int):
        self.length, self.sequence = length, first_place << SEQUENCE_BITS
        self.filled, self.held, self.ready = 0, [], []

    def add(self, doc_id, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            take = min(self.length - self.filled, len(ids) - start)
            self.held.append((doc_id, start, len(ids), ids[start:start + take]))
            self.filled += take
            start += take
            if self.filled == self.length:
                self._close([self.length])

    def finish(self) -> None:
        self._close([1 << b for b in range(self.filled.bit_length() - 1, -1, -1) if self.filled >> b & 1])

    def _close(self, sizes: list[int]) -> None:
        """Cut what is held into sequences of exactly these sizes."""
        pieces = iter(self.held)
        piece = next(pieces, None)
        for size in sizes:
            at = 0
            while at < size:
                doc_id, start, total, ids = piece
                take = min(size - at, len(ids))
                self.ready.append((self.sequence, at, doc_id, start, take, total, ids[:take].astype("<u4").tobytes()))
                at += take
                piece = (doc_id, start + take, total, ids[take:]) if take < len(ids) else next(pieces, None)
            self.sequence += 1
        self.filled, self.held = 0, []


def _pack(batches: Iterator[pa.RecordBatch], length: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), id_type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "token_ids"]

    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    stretch = None
    for batch in batches:
        for doc_id, place, ids in zip(batch["doc_id"].to_pylist(), batch["place"].to_pylist(), batch["ids"]):
            stretch = stretch or _Stretch(length, place)
            stretch.add(doc_id, np.frombuffer(ids.as_buffer(), "<u2"))
            if len(stretch.ready) >= 1000:
                yield out(stretch.ready)
                stretch.ready = []
    if stretch:
        stretch.finish()
        yield out(stretch.ready)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    One row per piece of a document: ``sequence_id`` and ``offset`` say where the
    piece lies, ``start`` and ``length`` which of the document's ``doc_tokens``
    ids it holds, and ``token_ids`` are those ids as little-endian unsigned
    32-bit integers.  Every id of every document, and the ``end_id`` after it,
    lies in exactly one piece.  Sequence ids rise along the curve.

    A null or empty text is a document with the end id alone.  Repeated rows
    are packed as often as they occur, a null ``doc_id`` is kept, other columns
    are ignored, and an empty table gives no pieces.  ``length`` must be a
    power of two.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    id_field = docs.schema["doc_id"].dataType
    tokens = written(tokenised(docs, tokenizer_path, end_id), "packing_tokens")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (tokens.repartitionByRange(partitions, "place")
            .sortWithinPartitions("place", "tie", "doc_id")
            .select("doc_id", "place", "ids")
            .mapInArrow(functools.partial(_pack, length=length, id_type=_arrow_type(id_field)),
                        PIECE_SCHEMA.format(id=id_field.simpleString())))


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def packed_documents_job(spark, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of ``documents`` lies in the packed sequences, with a checksum of its ids."""
    return piece_places(read_corpus_table(spark, source_dir, "documents"), tokenizer_path)


def piece_places(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack ``docs`` and keep a checksum of each piece in place of its ids.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    import os
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
