"""The Merkle manifest against a plain version of its rules, on rows built here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle_manifest
from tidemark.llm.merkle_manifest import build_manifest, folded_root, leaf_digest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, place string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _hash_up(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The last digest, and the siblings that each of ``digests`` meets on the way."""
    proofs, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, above_groups = [], []
        for at in range(0, len(digests), 3):
            run = digests[at:at + 3]
            for i in range(len(run)):
                for member in groups[at + i]:
                    proofs[member] += run[:i] + run[i + 1:]
            above.append(_hash(*run))
            above_groups.append(sum(groups[at:at + 3], []))
        digests, groups = above, above_groups
    return digests[0], proofs


def _plain_manifest(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    found, subroots = [], []
    for source in order:
        members = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        subroot, proofs = _hash_up([_leaf(r) for r in members])
        found.append((members, proofs))
        subroots.append(subroot)
    root, top_proofs = _hash_up(subroots)
    return sorted((str(r[0]), _leaf(r), subroot, root, _hash(*proof, *top))
                  for (members, proofs), subroot, top in zip(found, subroots, top_proofs) for r, proof in zip(members, proofs))


def _rows(sizes: dict) -> list[tuple]:
    draw = random.Random(3)
    rows = [(i, s, draw.choice(["en", None]), draw.choice([i, None]), draw.choice(["a\nb", "é\n", "", None, "z" * 5000]), "own", "own")
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("broadcast_nodes", [20_000, 0])
@pytest.mark.parametrize("sizes", [
    {"b": 100, "B": 1, None: 4, "": 3, "é": 28, "z": 2, "one": 1, "two": 1, "three": 9, "four": 10, "five": 27},
    {"only": 10}, {None: 1}, {"x": 1, "y": 1}])
def test_manifest_equals_plain_version(spark, monkeypatch, sizes, broadcast_nodes):
    monkeypatch.setattr(merkle_manifest, "BROADCAST_NODES", broadcast_nodes)
    rows = _rows(sizes)
    if len(sizes) > 4:
        rows += [rows[0], rows[0], (None, "b", None, None, "no id", "own", "own"), (rows[1][0], rows[1][1], "fr", 1, "same id", "own", "own")]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = manifest.withColumn("checked", folded_root(F.col("leaf"), F.col("proof")) == F.col("root")) \
        .withColumn("proof", proof_digest(F.col("proof"))).collect()
    assert all(r.checked for r in got)
    assert sorted((str(r.doc_id), r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.proof.hex()) for r in got) == _plain_manifest(rows)


def test_leaves_take_no_part_in_pointer_jumping(spark, monkeypatch):
    jumping, write = [], merkle_manifest.written

    def counted(df, job):
        table = write(df, job)
        jumping.extend([table.count()] if job == "manifest_pointers" else [])
        return table

    monkeypatch.setattr(merkle_manifest, "written", counted)
    assert build_manifest(spark.createDataFrame(_rows({"a": 90, "b": 1}), SCHEMA)).count() == 91
    assert len(jumping) > 1 and max(jumping) == 30 + 10 + 4 + 2 + 2


def test_a_changed_copy_misses_the_root(spark):
    docs = spark.createDataFrame(_rows({"a": 12, "b": 3}), SCHEMA)
    received = leaf_digest("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text")))
    manifest = build_manifest(docs.withColumn("copy", received), carried=("copy",))
    missed = manifest.where(folded_root(F.col("copy"), F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in missed] == [5]


def test_no_documents_have_no_manifest(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
