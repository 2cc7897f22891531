"""Near-duplicate groups: fast similarity sketches, banding and exact verification.

1. Every text becomes the set of its word shingles.  Texts with equal sets form
   a class, represented by the text of its least ``doc_id``, or by any if it has
   none; only representatives go on.
2. A fast similarity sketch of each set is cut into bands.  Sets that agree in
   a whole band share a bucket.  The representative with the least hash leads
   the bucket, and everyone in it joins the leader's circle.  Most of a
   document's buckets have the same leader, so it joins few circles.
3. Circles are dealt out in blocks of bounded size, the leader to each.  A task
   holds the full shingle sets of its block and finds the links that connect
   it; sets already connected are not compared again.
4. Where a circle had several blocks that did not end up connected, the documents
   outside its largest part are also compared with every block, so no link between
   blocks is lost.  If they are many, as among pages made from one template, the
   circle is first cut into smaller ones that share a rare shingle (see
   ``_by_rare_shingles``).  Texts that only share what all have in common then meet
   nowhere, and the work grows with their number, not its square.
5. The components of the links are the groups.

No step compares or emits all pairs of a group of copies, and every link is
confirmed on full sets.  Two texts at the limit of similarity 0.8 share no
bucket with a probability of 5 in a million, and less above it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidemark.llm.sketches import fast_similarity_sketches, mix, shingle_set
from tidemark.llm.tables import read_corpus_table, written
from tidemark.operators.components import connected_components

BANDS, BAND_WIDTH = 40, 6
#: Sets of a circle compared within one task; a long one counts once for each ``SET_SHINGLES``.
BLOCK_SIZE = 1000
SET_SHINGLES = 4000
#: A shingle is common in a circle if one set in so many of a block holds it.
COMMON_IN = 50


def _sketch(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            sets = [shingle_set(t, shingle_words) for t in batch["text"].to_pylist()]
            rows = fast_similarity_sketches(sets, BANDS * BAND_WIDTH).reshape(len(sets), BANDS, BAND_WIDTH)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(sets), 0)
            for i in range(BAND_WIDTH):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array([len(s) for s in sets], pa.int64()), _set_keys(sets),
                 pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                names=["doc_id", "row_key", "n_shingles", "node", "bands"])


def _set_keys(sets: list[np.ndarray]) -> pa.Array:
    """128 bits for each set, so that different sets don't share a key in a corpus of any size."""
    return pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            sets = [shingle_set(t, shingle_words) for t in whole["text"].slice(at, 256).to_pylist()]
            yield pa.RecordBatch.from_arrays([_set_keys(sets), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["node", "shingles"])


def linked_sets(sets: list[np.ndarray], percent: int, parts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that connect all sets connected at ``percent`` similarity or more.

    ``parts`` numbers sets that are known to be connected; they are not compared
    with each other.  Sets are searched breadth first, each against those not
    reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marks = np.zeros(codes.max() + 1, np.int32)
    waiting = np.ones(len(sets), bool)
    links = []
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first] = False
        reached = [first]
        while reached and waiting.any():
            now = reached.pop()
            if parts is not None:
                known = np.flatnonzero(waiting & (parts == parts[now]))
                waiting[known] = False
                reached.extend(known.tolist())
            near_size = waiting & (100 * np.minimum(sizes, sizes[now]) >= percent * np.maximum(sizes, sizes[now]))
            if not near_size.any():
                continue
            own = codes[starts[now]:starts[now] + sizes[now]]
            marks[own] = 1
            if near_size.sum() * 4 < len(sets):
                at = np.flatnonzero(near_size)
                common = np.array([marks[codes[starts[i]:starts[i] + sizes[i]]].sum() for i in at])
            else:
                at, common = np.arange(len(sets)), np.add.reduceat(marks[codes], starts)
            marks[own] = 0
            linked = at[near_size[at] & (100 * common >= percent * (sizes[at] + sizes[now] - common))]
            waiting[linked] = False
            links.extend((now, i) for i in linked.tolist())
            reached.extend(linked.tolist())
    return links


def _block_sets(block: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]


def _link_block(block: pa.Table, percent: int) -> pa.Table:
    parts = None
    if "part" in block.column_names:
        parts = block["part"].combine_chunks().dictionary_encode().indices.to_numpy()
    links = np.array(linked_sets(_block_sets(block), percent, parts), np.int64).reshape(-1, 2)
    return pa.table({"a": block["node"].take(pa.array(links[:, 0])), "b": block["node"].take(pa.array(links[:, 1]))})


def _circles(representatives: DataFrame) -> DataFrame:
    """``leader`` and ``node`` for everyone who shares a bucket with others, in numbered blocks.

    A leader has a row for each of its circle's ``blocks``, any other node one row.
    ``load`` is what a node counts in a block.
    """
    banded = representatives.select("node", F.ceil(F.col("n_shingles") / SET_SHINGLES).alias("load"),
                                    F.explode("bands").alias("bucket"))
    leaders = (banded.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where("leader < last").drop("last"))
    circles = written(banded.join(leaders, "bucket").select("leader", "node", "load").distinct(), "near_duplicate_circles")
    large = circles.groupBy("leader").agg(_blocks(F.col("load")).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.when(F.col("node") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_dealt("blocks")))
    return (circles.join(large, "leader", "left").withColumn("blocks", blocks)
            .select("leader", "node", "load", "blocks", F.explode(block).alias("block")))


def _blocks(load: Column) -> Column:
    return F.ceil(F.sum(load) / BLOCK_SIZE).cast("int")


def _dealt(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def _with_outer(circles: DataFrame) -> DataFrame:
    """Add ``outer``: whether a node lies outside the largest connected ``part`` of its circle."""
    main = (circles.groupBy("leader", "part").count().groupBy("leader")
            .agg(F.max_by("part", F.struct("count", "part")).alias("main")))
    return circles.join(main, "leader").withColumn("outer", F.col("part") != F.col("main")).drop("main")


def _between_blocks(circles: DataFrame) -> DataFrame:
    """Blocks of each circle beside blocks of those nodes of it that every missing link touches.

    A missing link has an end that is ``outer`` and one that is ``short``; whichever are fewer do.
    """
    outer, short = F.when(F.col("outer"), F.col("load")), F.when(F.col("short"), F.col("load"))
    sizes = (circles.groupBy("leader")
             .agg(_blocks(F.col("load")).alias("blocks"), F.least(_blocks(outer), _blocks(short)).alias("others"),
                  (F.sum(short) < F.sum(outer)).alias("by_short"), F.count(outer).alias("outers"), F.count(short).alias("shorts"))
             .where("outers > 0 and shorts > 0").drop("outers", "shorts"))
    sized = circles.join(sizes, "leader")
    every = [F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("blocks", "others")]
    members = sized.select("leader", "node", "part", _dealt("blocks").alias("block"), every[1].alias("other"))
    centres = (sized.where(F.when(F.col("by_short"), F.col("short")).otherwise(F.col("outer")))
               .select("leader", "node", "part", every[0].alias("block"), _dealt("others").alias("other")))
    return members.unionByName(centres).distinct()


def _common_shingles(block: pa.Table) -> pa.Table:
    """The shingles that many sets of a block hold, and in how many they are."""
    shingles, times = np.unique(np.concatenate(_block_sets(block)), return_counts=True)
    common = times * COMMON_IN >= max(block.num_rows, 2 * COMMON_IN)
    return pa.table({"leader": block["leader"][:1], "shingles": pa.array([shingles[common].tobytes()], pa.binary()),
                     "times": pa.array([times[common].tobytes()], pa.binary())})


def rare_shingles(shingles: np.ndarray, common: np.ndarray, times: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set, and how many of them come first.

    Two sets with a similarity of ``percent`` or more share a shingle that is among
    the first ones of the smaller set and anywhere in those of the larger.  That holds for any
    order that all sets keep to: ``times`` of the sorted ``common`` shingles, others before them.
    """
    seen = np.zeros(len(shingles), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        seen = np.where(common[at] == shingles, times[at], 0)
    size = len(shingles)
    long = size + percent * size // -100 + 1
    short = size + 2 * percent * size // -(100 + percent) + 1
    return shingles[np.lexsort((shingles, seen))[:long]], short


def _rare(block: pa.Table, known: pa.Table, percent: int) -> pa.Table:
    common = times = np.zeros(0, np.uint64)
    if known.num_rows:
        common = np.frombuffer(known["shingles"][0].as_buffer(), np.uint64)
        times = np.frombuffer(known["times"][0].as_buffer(), np.int64)
    found = [rare_shingles(s, common, times, percent) for s in _block_sets(block)]
    rows = pa.array(np.repeat(np.arange(len(found)), [len(s) for s, _ in found]))
    return pa.table({
        "leader": block["leader"].take(rows), "node": block["node"].take(rows), "part": block["part"].take(rows),
        "load": block["load"].take(rows),
        "shingle": np.concatenate([s for s, _ in found] or [np.zeros(0, np.uint64)]).view(np.int64),
        "short": np.concatenate([np.arange(len(s)) < short for s, short in found] or [np.zeros(0, bool)])})


def _by_rare_shingles(circles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Cut circles into smaller ones, whose nodes share one of their rarest shingles; no link is lost.

    One block of a circle tells which shingles are common in it.  ``short`` marks
    nodes that may be the smaller end of a link.
    """
    sizes = circles.groupBy("leader").agg(_blocks(F.col("load")).alias("blocks"))
    dealt = (circles.join(sizes, "leader").join(sets, "node")
             .select("leader", "node", "part", "load", "shingles", _dealt("blocks").alias("block")))
    common = written(dealt.where("block = 0").groupBy("leader")
                     .applyInArrow(_common_shingles, "leader binary, shingles binary, times binary"), "near_duplicate_common")
    known = common.join(sizes, "leader").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def rare(block: pa.Table, known: pa.Table) -> pa.Table:
        return _rare(block, known, percent)

    rows = written(dealt.groupBy("leader", "block").cogroup(known.groupBy("leader", "block")).applyInArrow(
        rare, "leader binary, node binary, part binary, load long, shingle long, short boolean"), "near_duplicate_rare")
    shared = (rows.groupBy("leader", "shingle")
              .agg(F.min("node").alias("first"), F.min("part").alias("part"), F.max("part").alias("last"), F.max("short").alias("short"))
              .where("short and part < last").select("leader", "shingle", "first"))
    return (rows.join(shared, ["leader", "shingle"]).groupBy(F.col("first").alias("leader"), "node", "part", "load")
            .agg(F.max("short").alias("short")))


def _unconnected(circles: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What is left to compare of circles with several blocks, given the connected ``groups`` so far."""
    parts = groups.withColumnRenamed("component", "part")
    placed = (circles.where("blocks > 1").select("leader", "node", "load").distinct().join(parts, "node", "left")
              .withColumn("part", F.coalesce("part", "node")))
    placed = written(_with_outer(placed).withColumn("short", F.lit(True)), "near_duplicate_parts")
    many = (placed.where("outer").groupBy("leader").agg(_blocks(F.col("load")).alias("blocks")).where("blocks > 1")
            .select("leader"))
    few = _between_blocks(placed.join(many, "leader", "left_anti"))
    if many.isEmpty():
        return few
    smaller = written(_by_rare_shingles(placed.join(many, "leader", "left_semi").drop("outer", "short"), sets, percent),
                      "near_duplicate_circles")
    return few.unionByName(_between_blocks(_with_outer(smaller)))


def _row_key() -> Column:
    """A key of ``doc_id`` and ``text`` that is never null; only repeated rows share it."""
    return F.xxhash64("doc_id", F.col("text").cast("string"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose shingle sets overlap by ``percent`` or more.

    One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the least
    ``doc_id`` reachable over links, the row's own included) and ``kept`` (the
    row is that document; where several texts of the group have that id, one of
    them).  Words lie between ASCII white space; A-Z count as a-z.  A text with
    fewer than ``shingle_words`` words is one shingle.  A null text and one
    without words have an empty set and no links.  Repeated rows are all returned,
    and kept together.  A null ``doc_id`` never names a group, unless all its rows
    lack one; then one of their texts is kept.  Other columns are ignored, and an
    empty table gives no rows.
    """
    return _grouped(docs, shingle_words, percent).drop("row_key")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The columns of ``near_duplicate_groups`` and each row's ``row_key``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", _row_key().alias("row_key"), F.col("text").cast("string").alias("text"))
    sketched = written(texts.mapInArrow(
        functools.partial(_sketch, shingle_words=shingle_words),
        f"doc_id {id_type}, row_key long, n_shingles long, node binary, bands array<long>"), "near_duplicate_sketches")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first")
    classes = (sketched.where("n_shingles > 0").groupBy("node").agg(first)
               .select("node", "first", F.col("first.row_key").alias("row_key")))
    representatives = (sketched.join(classes.select("node", "row_key"), ["node", "row_key"], "left_semi")
                       .dropDuplicates(["node", "row_key"]))
    circles = written(_circles(representatives), "near_duplicate_circles")

    members = circles.select("node").distinct().join(classes, "node").select("row_key")
    chosen = texts.join(members.hint("shuffle_hash"), "row_key", "left_semi").dropDuplicates(["row_key"])
    sets = written(chosen.mapInArrow(
        functools.partial(_sets, shingle_words=shingle_words), "node binary, shingles binary"), "near_duplicate_sets")

    def link(block: pa.Table) -> pa.Table:
        return _link_block(block, percent)

    links = written(circles.select("leader", "block", "node").join(sets, "node").groupBy("leader", "block").applyInArrow(link, "a binary, b binary"),
                    "near_duplicate_links")
    groups = connected_components(links, "a", "b")
    crossing = _unconnected(circles, groups, sets, percent)
    more = written(crossing.join(sets, "node").groupBy("leader", "block", "other").applyInArrow(link, "a binary, b binary"),
                   "near_duplicate_links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")

    named = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    found = named.join(least, "component").select("node", "least")
    empty = F.col("n_shingles") == 0
    return (sketched.select("doc_id", "row_key", "n_shingles", "node").join(found, "node", "left")
            .select("doc_id", "row_key", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
                    (empty | (F.col("row_key") == F.col("least.row_key"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay: one text of each group, and texts without words.

    Rows go by ``doc_id`` and text together, so another text under the same id stays.
    """
    dropped = _grouped(docs, shingle_words, percent).where("not kept").select(F.col("row_key").alias("__row_key"))
    return (docs.withColumn("__row_key", _row_key())
            .join(dropped.hint("shuffle_hash"), "__row_key", "left_anti").select(*docs.columns))


def near_duplicates_job(spark, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, on shingles of four words."""
    return near_duplicate_groups(read_corpus_table(spark, source_dir, "documents"), shingle_words=4)
