"""The whole pipeline over a small table: what each stage keeps, and that packing holds all of it."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SYLLABLES = {"en": ["the", "ing", "and", "ther", "wh"], "fr": ["eau", "que", "les", "è", "oi"]}


def _text(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented texts in two languages; 1000 and up are copies, 2000 and up near copies, 3000 and up hold no letters."""
    draw = random.Random(5)
    rows = [(i, _text(draw, lang, draw.randint(40, 200)), lang, "ab"[i % 2]) for i in range(60) for lang in [draw.choice(["en", "fr"])]]
    rows += [(1000 + i, *rows[i][1:]) for i in range(20)]
    rows += [(2000 + i, rows[i][1] + " more", *rows[i][2:]) for i in range(20, 40)]
    rows += [(3000, None, "en", "a"), (3001, "", None, "b"), (3002, "12 34 !", "fr", None)]
    folder = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder), {r[0]: r for r in rows}


def test_pipeline(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = Counter(r["doc_id"] for r in docs.collect())
        assert all(tuple(r)[:4] == rows[r["doc_id"]] for r in docs.collect())
    assert set(kept["languages"]) == {i for i in rows if i < 3000}
    # Of equal texts the largest id stays.
    assert set(kept["exact duplicates"]) == {i for i in kept["languages"] if not i < 20}
    # Of near copies the least id stays.
    assert set(kept["near duplicates"]) == {i for i in kept["exact duplicates"] if i < 2000}
    assert set(kept["source mix"]) <= set(kept["near duplicates"]) and max(kept["source mix"].values()) <= 3

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed, places = Counter(), defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        packed[r["doc_id"]] += r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert packed == {i: times * (len(tokenizer.encode(rows[i][1], add_special_tokens=False).ids) + 1)
                      for i, times in kept["source mix"].items()}
    for pieces in places.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 4096
