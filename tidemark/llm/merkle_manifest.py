"""A Merkle manifest of a corpus: one root for all documents, and a proof for each of them.

Every document is a leaf.  The leaves of a source, in order, are hashed in runs
of three, the results again, until one digest is left: the source's subroot.  The
subroots of all sources are hashed in the same way to the root.

Proofs come from pointer jumping.  At first every node above the leaves knows its
parent and the siblings that are hashed with it.  A self-join then gives each node
its ancestor's ancestor and appends that one's siblings to its own, which doubles
the distance.  After a few joins every node points to the root, and what it has
gathered is its proof.  The leaves, most of all nodes, are joined only once: a run
of them takes the proof of its parent.

A digest depends on at most three others, and at most ``3 ** distance`` nodes
point to the same ancestor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.ordering import numbered
from tidemark.llm.tables import written
from tidemark.operators.sizing import broadcast_if_small

#: Nodes hashed together.
RUN = 3
#: Columns that make up a leaf.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree whose leaves are the subroots; those of the sources are numbered from 0.
_TOP = -1
#: Nodes, each with its siblings, that are sent to every task; more are joined by a shuffle.
BROADCAST_NODES = 20_000


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of ``values``, each as its UTF-8 length, ``:`` and itself, or ``-`` for null."""
    fields = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*fields), 256))


def _no_siblings() -> Column:
    return F.array().cast("array<struct<before:binary,after:binary>>")


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(digests: Column) -> Column:
    """The digests of a run, or of a part of one, end to end."""
    return F.concat(*[F.coalesce(F.get(digests, F.lit(i)), F.lit(b"")) for i in range(RUN)])


def _digest(joined: Column) -> Column:
    return F.unhex(F.sha2(hex_text(joined), 256))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a ``leaf`` and the ``proof`` of its place lead to."""
    return F.aggregate(proof, leaf, lambda below, run: _digest(F.concat(run["before"], below, run["after"])))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a ``proof`` from the leaf to the root, left to right."""
    siblings = F.transform(proof, lambda run: hex_text(F.concat(run["before"], run["after"])))
    return F.unhex(F.sha2(F.array_join(siblings, ""), 256))


def _hashed_runs(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Hash ``leaves`` (``tree``, ``nodes`` in it, ``place``, ``digest``, ``row``) up to one digest for each tree.

    Returns all runs, by ``level``; the last digest of each ``tree``; and the levels of the highest tree.
    """
    runs, tops, level = [], [], 0
    nodes, most = leaves, leaves.agg(F.max("nodes")).first()[0] or 0
    while True:
        tops.append(nodes.where("nodes = 1").select("tree", "digest", F.lit(level).alias("level"), "row"))
        if most <= 1:
            break
        run = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
        level_runs = written(nodes.where("nodes > 1")
                             .groupBy("tree", "nodes", F.floor(F.col("place") / RUN).alias("parent")).agg(run.alias("run"))
                             .withColumn("level", F.lit(level)), "manifest_runs")
        runs.append(level_runs)
        nodes = level_runs.select("tree", F.ceil(F.col("nodes") / RUN).alias("nodes"), F.col("parent").alias("place"),
                                  _digest(_joined(F.col("run.digest"))).alias("digest"),
                                  F.lit(None).cast(leaves.schema["row"].dataType).alias("row"))
        most, level = -(-most // RUN), level + 1
    return _union(runs), _union(tops), level


def _union(parts: list[DataFrame]) -> DataFrame | None:
    whole = None
    for part in parts:
        whole = part if whole is None else whole.unionByName(part)
    return whole


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _parent() -> Column:
    """The node that a run is hashed to; for a source's last run that is the subroot, a leaf of the top tree."""
    subroot = (F.col("tree") != _TOP) & (F.col("nodes") <= RUN)
    return F.when(subroot, _node(F.lit(_TOP), F.lit(0), F.col("tree"))).otherwise(
        _node(F.col("tree"), F.col("level") + 1, F.col("parent")))


def _members(runs: DataFrame, *columns: str) -> DataFrame:
    """Every node of ``runs`` with its ``place``, ``digest`` and ``row``, its siblings as ``proof``, and ``columns``.

    A node that is its whole tree is hashed with none, so its proof is empty.
    """
    own = F.col("at")
    siblings = F.struct(_joined(F.slice("run.digest", F.lit(1), own)).alias("before"),
                        _joined(F.slice("run.digest", own + 2, F.lit(RUN))).alias("after"))
    return (runs.select("*", F.posexplode("run").alias("at", "one"))
            .select("one.*", F.when(F.col("nodes") > 1, F.array(siblings)).otherwise(_no_siblings()).alias("proof"), *columns))


def _pointers(runs: DataFrame) -> DataFrame:
    """Every node of ``runs`` with its parent as ``ancestor`` and its siblings as ``proof``."""
    return (_members(runs.withColumn("ancestor", _parent()), "tree", "level", "ancestor")
            .select(_node(F.col("tree"), F.col("level"), F.col("place")).alias("node"), "ancestor", "proof"))


def _jumped(nodes: DataFrame, root: Column, height: int) -> DataFrame:
    """Double the distance of all ``ancestor`` pointers until every parent of leaves has reached ``root``.

    Other nodes stay as long as such a parent may still point to them.
    """
    # Nodes at the root look for a node that no tree has, each for one of its own, so they share no key.
    nowhere = _node(F.col("node.tree"), -1 - F.col("node.level"), F.col("node.place"))
    wanted = F.when(F.col("ancestor") == root, nowhere).otherwise(F.col("ancestor"))
    top = F.col("node.tree") == _TOP
    nodes, distance = written(nodes, "manifest_pointers"), 1
    while distance < height:
        upper = (nodes.where(top | (F.col("node.level") > 1))
                 .select(F.col("node").alias("wanted"), F.col("ancestor").alias("next"), F.col("proof").alias("more")))
        joined = (nodes.withColumn("wanted", wanted).join(broadcast_if_small(upper, BROADCAST_NODES), "wanted", "left")
                  .select("node", F.coalesce("next", "ancestor").alias("ancestor"),
                          F.concat("proof", F.coalesce("more", _no_siblings())).alias("proof")))
        distance *= 2
        nodes = written(joined.where(top | ((F.col("node.level") - 1) % distance == 0)), "manifest_pointers")
    return nodes


def build_manifest(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``).

    One row per input row: ``doc_id``, ``source``, the ``carried`` columns, ``leaf``,
    ``subroot`` (of its source), ``root`` and ``proof``: for each run from the leaf
    to the root, the siblings before and after.  All digests are binary.  To check
    a copy of a document, see whether ``folded_root(leaf_digest(...), proof)``
    equals ``root``.

    Leaves go by ``doc_id`` within their source, sources by UTF-8 bytes; nulls come
    first, and a null source is a source of its own.  Rows that share a ``doc_id``
    go by their digests, and repeated rows each have a leaf.  Other columns are
    ignored, and an empty table gives no rows.
    """
    leaves = written(docs.select(
        F.struct(F.col("source").cast("string").alias("source")).alias("key"), "doc_id",
        leaf_digest(*LEAF_COLUMNS).alias("digest"), F.struct(*carried).alias("carried")
        if carried else F.lit(True).alias("carried")), "manifest_leaves")
    leaves = numbered(leaves, "key", "doc_id", "digest")
    sources = numbered(leaves.groupBy("key").agg(F.min("position").alias("first"), F.count("*").alias("nodes")),
                       "key", name="tree")
    sources = written(sources, "manifest_sources")
    row = F.struct("doc_id", "key.source", "carried").alias("row")
    runs, subroots, height = _hashed_runs(
        leaves.join(broadcast_if_small(sources), "key")
        .select("tree", "nodes", (F.col("position") - F.col("first")).alias("place"), "digest", row))
    subroots = written(subroots, "manifest_subroots")
    no_row = F.lit(None).cast(subroots.schema["row"].dataType).alias("row")
    top_runs, root, top_height = _hashed_runs(subroots.select(
        F.lit(_TOP).cast("long").alias("tree"), F.lit(subroots.count()).alias("nodes"), F.col("tree").alias("place"), "digest", no_row))
    root = root.first()
    alone = subroots.where("level = 0").select(
        "tree", F.lit(1).cast("long").alias("nodes"), F.lit(0).cast("long").alias("parent"),
        F.array(F.struct(F.lit(0).cast("long").alias("place"), "digest", "row")).alias("run"), "level")
    runs = _union([alone, *[r for r in (runs, top_runs) if r is not None]])
    of_leaves = (F.col("tree") != _TOP) & (F.col("level") == 0)
    proofs = _jumped(_pointers(runs.where(~of_leaves)), _node(F.lit(_TOP), F.lit(top_height), F.lit(0)), max(height - 1, 0) + top_height)
    proven = (runs.where(of_leaves).withColumn("node", _parent())
              .join(proofs.select("node", F.col("proof").alias("more")), "node", "left"))
    return (_members(proven, "tree", "more").withColumn("proof", F.concat("proof", F.coalesce("more", _no_siblings())))
            .join(broadcast_if_small(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
            .withColumn("root", F.lit(root["digest"] if root else None).cast("binary"))
            .select("row.doc_id", "row.source", *[F.col(f"row.carried.{c}") for c in carried],
                    F.col("digest").alias("leaf"), "subroot", "root", "proof"))
