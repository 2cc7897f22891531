"""Fingerprint trees on texts built here."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm.fingerprints import edited_span, likeness, text_tree

PARAGRAPH = r"(?s)[^\n.!?;:,|、。！-？]{1,60}.?[ \n]?|."


def _compare(spark, pairs):
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id long, text string, other string")
    trees = table.select("id", text_tree(F.col("text")).alias("a"), text_tree(F.col("other")).alias("b"))
    return trees.select("a.root", F.col("b.root").alias("other_root"), likeness(F.col("a"), F.col("b")).alias("likeness"),
                        edited_span(F.col("a"), F.col("b")).alias("span")).orderBy("id").collect()


def _text(draw, sentences, words="abc dé 🙂f gh".split()):
    return "".join(" ".join(draw.choice(words) + str(draw.randrange(1000)) for _ in range(draw.randint(1, 15)))
                   + draw.choice([". ", ",", "\n", "。"]) for _ in range(sentences))


def _plain_likeness(text, other):
    own, others = set(re.findall(PARAGRAPH, text)), set(re.findall(PARAGRAPH, other))
    total = sum(map(len, own)) + sum(map(len, others))
    return 1.0 if text == other else 2 * sum(map(len, own & others)) / total if total else 0.0


def test_trees_against_whole_texts(spark):
    draw = random.Random(2)
    pairs = []
    for _ in range(60):
        text = _text(draw, draw.randint(1, 300))
        start = draw.randrange(len(text))
        end = min(len(text), start + draw.randrange(200))
        pairs.append((text, text[:start] + _text(draw, draw.randint(0, 3)) + text[end:]))
    pairs += [("", "x"), ("x", ""), ("same\n" * 20_000, "same\n" * 20_001), ("no marks " * 3000, "no marks " * 3000)]
    for (text, other), found in zip(pairs, _compare(spark, pairs)):
        assert (found.root == found.other_root) == (text == other) == (found.span is None)
        assert found.likeness == pytest.approx(_plain_likeness(text, other))
        if found.span:
            tail = len(text) - found.span.end
            assert text[:found.span.start] == other[:found.span.start] and (not tail or text[-tail:] == other[-tail:])


def test_a_small_edit_is_found_where_it_is(spark):
    sentences = [f"This is sentence number {i} of a text built for the test.\n" for i in range(400)]
    text = "".join(sentences)
    edited = "".join(sentences[:200] + ["Another one.\n"] + sentences[201:])
    span = _compare(spark, [(text, edited)])[0].span
    assert (span.start, span.end) == (len("".join(sentences[:200])), len("".join(sentences[:201])))


def test_null_is_an_empty_text(spark):
    found = _compare(spark, [(None, ""), (None, None)])
    assert len({r.root for r in found}) == 1 and [r.likeness for r in found] == [1.0, 1.0]
