"""Operators on documents, each against a plain version of the same rule on rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import exact_duplicates, languages, mixing, near_duplicates, packing, quality, sharding

SCHEMA = "doc_id long, text string, lang string, source string, kept string, target string"
WORDS = [a + b + c for a in "bdklmprst" for b in "aeiou" for c in ("n", "r", "st", "")]


def _text(draw: random.Random, length: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(length))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: exact and near copies, nulls, blanks, a very long one, a repeated row, a null id."""
    draw = random.Random(7)
    texts = [_text(draw, draw.randint(1, 120)) for _ in range(60)]
    for text in texts[:25]:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3]] * 12 + [texts[4].upper(), None, "", " \n\t ", "1234 !!", _text(draw, 30_000), "l'été d'Élodie, ça!"]
    found = [(i, t, None if i % 9 == 0 else "x", None if i % 5 == 0 else f"s{i % 5}", "own", "own")
             for i, t in enumerate(texts)]
    return [*found, found[7], (None, texts[3], "x", "s1", "own", "own")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_holds_every_token_once(docs, no_docs, rows):
    tokenizer = Tokenizer.from_file(_tokenizer_path())
    pieces = packing.pack_documents(docs, _tokenizer_path(), length=256).collect()
    sequences, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 256 and ends & (ends - 1) == 0  # nothing to pad
    want = defaultdict(list)
    for doc_id, text, *_ in rows:
        want[doc_id] += tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    got = {i: sorted(t for _, ids in p for t in ids) for i, p in parts.items()}
    assert got == {i: sorted(ids) for i, ids in want.items()}
    once = next(i for i, t, *_ in rows if t and len(t) > 50_000)
    assert [t for _, ids in sorted(parts[once]) for t in ids] == want[once]
    assert packing.pack_documents(no_docs, _tokenizer_path()).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, _tokenizer_path(), length=1000)


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    index = packing.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def _components(rows, width, percent):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))})
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[top(i)] = top(j)
    least = defaultdict(list)
    for i, row in enumerate(rows):
        least[top(i)].append(row[0])
    return [(r[0], len(s), min((x for x in least[top(i)] if x is not None), default=None))
            for i, (r, s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("block_size", [1000, 4])
def test_near_duplicates_equal_all_comparisons(docs, rows, monkeypatch, block_size):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", block_size)
    got = near_duplicates.near_duplicate_groups(docs, shingle_words=4).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter(_components(rows, 4, 80))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def _family(count: int, changed: int, seed: int) -> list[tuple[int, str]]:
    """Invented texts of 200 words that differ from one original in ``changed`` words each."""
    draw = random.Random(seed)
    base = _text(draw, 200).split()
    texts = []
    for i in range(count):
        words = list(base)
        for at in draw.sample(range(200), changed):
            words[at] = f"own{i}at{at}"
        texts.append((i, " ".join(words)))
    return texts


def test_near_duplicates_in_a_family_around_the_limit(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", 6)
    rows = _family(60, 9, 1)
    # A few texts have a close relative, most likely in another block.
    rows += [(100 + i, text + " end") for i, text in rows[:20]]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4)
    want = _components(rows, 4, 80)
    assert 2 < len({w[2] for w in want}) < 75
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == Counter(want)


def test_work_below_the_limit_grows_with_the_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", 20)
    compared = []
    unconnected = near_duplicates._unconnected

    def counted(*args):
        found = unconnected(*args)
        compared.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_unconnected", counted)
    for count in (200, 400):
        docs = spark.createDataFrame(_family(count, 9, 2), "doc_id long, text string")
        assert near_duplicates.near_duplicate_groups(docs, shingle_words=4).where("kept").count() > count * 0.9
    assert compared[1] <= 3 * max(compared[0], 100), compared


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_linked_sets_share_a_rare_shingle(percent):
    draw = np.random.default_rng(percent)
    common = np.arange(0, 60, dtype=np.uint64)
    times = draw.integers(2, 50, 60)
    for _ in range(2000):
        base = draw.permutation(100)[:draw.integers(1, 60)]
        a, b = (np.unique(np.concatenate([base, draw.integers(100, 200, draw.integers(0, 12))])).astype(np.uint64) for _ in "ab")
        if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
            small, large = sorted((a, b), key=len)
            first, short = near_duplicates.rare_shingles(small, common, times, percent)
            assert np.intersect1d(first[:short], near_duplicates.rare_shingles(large, common, times, percent)[0]).size


def test_near_duplicates_of_texts_without_an_id(spark):
    words = _text(random.Random(5), 100)
    other = _text(random.Random(6), 100)
    rows = [(None, words), (1, words + " end"), (2, "start " + words), (None, other), (None, other), (None, other + " end")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == {(None, 1): 1, (1, 1): 1, (2, 1): 1, (None, None): 3}
    assert [r.doc_id for r in got if r.kept and r.component_id == 1] == [1]
    assert len({r.n_shingles for r in got if r.kept and r.component_id is None}) == 1


def test_dropping_near_duplicates_spares_other_texts_of_the_same_id(spark):
    words, other = _text(random.Random(5), 100), _text(random.Random(6), 100)
    rows = [(1, words), (2, words + " end"), (2, other), (None, "start " + words)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, words), (2, other)]


def test_near_duplicates_of_nothing(no_docs, docs):
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_exact_duplicates(docs, no_docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = Counter((i, max(x for x in ids if x is not None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids)
    for capacity in (250_000, 8):  # one bucket, and a directory that doubled
        got = exact_duplicates.exact_duplicate_groups(docs, capacity).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert sorted(r.text_sha256 for r in got if r.kept) == sorted({r.text_sha256 for r in got})
    buckets = exact_duplicates.build_index(docs, 8).groupBy("bucket").count().collect()
    assert len(buckets) > 4
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_duplicates.exact_duplicate_groups(no_docs).count() == 0


def test_exact_duplicates_with_ids_of_text_and_clashing_names(docs):
    named = docs.select(F.concat(F.lit("id "), "doc_id").alias("doc_id"), "text", F.lit("own").alias("copy"), F.lit("own").alias("row"))
    kept = exact_duplicates.drop_exact_duplicates(named)
    assert kept.columns == named.columns and kept.where("copy = 'own' and row = 'own'").count() == kept.count()
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in named.collect()})


def test_mixing_meets_targets(spark, docs, no_docs):
    weights = mixing.cycled_weights(docs, (5, 2, 1))
    assert {r.source: r.weight for r in weights.collect()} == {"s1": 5, "s2": 2, "s3": 1, "s4": 5, None: 2}
    mix = mixing.mix_sources(docs, weights, block_tokens=4).toPandas()
    assert len(mix) == docs.count() and (mix["taken"] <= 3 * mix["size"]).all()
    totals = mix.groupby("target").agg({"size": "sum", "source_size": "first", "taken": "sum"})
    assert abs(totals.index.to_numpy().sum() - mix["size"].sum()) < 1
    assert (abs(totals["taken"] - totals.index) <= 16).all()
    again = mixing.mix_sources(docs.repartition(3), weights, block_tokens=4).toPandas()
    order = ["doc_id", "size"]
    assert mix.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    assert mixing.mix_sources(no_docs, mixing.cycled_weights(no_docs, (1,))).count() == 0
    assert mixing.mixed_documents(docs, weights).columns == docs.columns


@pytest.mark.parametrize("shard_tokens", [1_000_000, 500])
def test_small_sources_meet_their_targets_in_any_number_of_shards(spark, shard_tokens):
    rows = [(i, "a b c d e", "short") for i in range(100)] + [(i, "word " * 100, "long") for i in range(100, 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("short", 1.0), ("long", 1.0)], "source string, weight double")
    mix = mixing.mix_sources(docs, weights, shard_tokens=shard_tokens).toPandas()
    totals = mix.groupby("target")["taken"].sum()
    assert totals.index.tolist() == [1500, 39_000]
    assert (abs(totals - totals.index) <= mixing.BLOCK_TOKENS).all() and (mix["taken"] <= 3 * mix["size"]).all()


def test_block_quotas_of_shards_add_up(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARDS_TOGETHER", 3)
    draw = random.Random(3)
    shards = [(key, shard, draw.randint(1, 400)) for key in "ab" for shard in range(20) if shard % 7]
    words = {key: sum(w for k, _, w in shards if k == key) for key in "ab"}
    quota = {"a": 101, "b": 3}
    got = mixing._shard_quotas(spark.createDataFrame(shards, "key string, shard long, words long"),
                               spark.createDataFrame([(k, words[k], quota[k]) for k in "ab"], "key string, source_size long, quota long"))
    rows = got.collect()
    assert Counter({k: sum(r.blocks for r in rows if r.key == k) for k in "ab"}) == quota
    assert all(abs(r.blocks - r.words * quota[r.key] / words[r.key]) <= 1 for r in rows) and len(rows) == len(shards)


def test_documents_longer_than_their_sources_run_enter_by_their_share(spark):
    rows = [(i, "word " * 160, f"long{i}") for i in range(60)] + [(i, "word " * 96, "rest") for i in range(100, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([*((f"long{i}", 64.0) for i in range(60)), ("rest", 15_360.0)],
                                    "source string, weight double")
    mix = mixing.mixed_documents(docs, weights).toPandas()
    assert 12 <= mix["source"].str.startswith("long").sum() <= 36  # two fifths of 60


def test_mixed_documents_hold_rows_without_an_id(spark):
    rows = [(None if i % 2 else i // 4, f"text{i} " * 32, "a" if i < 40 else "b") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    mix = Counter(r.text for r in mixing.mixed_documents(docs, weights).collect())
    taken = {s: [mix[t] for _, t, source in rows if source == s] for s in "ab"}
    assert set(taken["a"]) <= {1, 2} and set(taken["b"]) <= {0, 1}
    assert abs(sum(taken["a"]) - 60) <= 1 and abs(sum(taken["b"]) - 20) <= 1


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 1.0), ("c", 50, 5.0), (None, 0, 2.0)],
                                  "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30, "c": 150, "b": 880, None: 0}


def test_quotas_follow_highest_quotients(spark):
    claims = {"a": 5.45, "b": 3.45, "c": 1.45, "d": 0.65}
    rows = [(0, s, 100, c) for s, c in claims.items()]
    got = mixing._quotas(spark.createDataFrame(rows, "shard int, source string, blocks long, claim double"), 3.0)
    seats = Counter(s for _, s in sorted(((c / (2 * n + 1), s) for s, c in claims.items() for n in range(20)), reverse=True)[:11])
    assert {r.source: r.quota for r in got.collect()} == seats


def test_sharding(docs, no_docs, rows):
    got = sharding.shard_documents(docs, 5, row_bytes=16).toPandas()
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    ids = [None if i != i else int(i) for i in got["doc_id"]]
    assert Counter(zip(ids, got["size"], got["text_crc32"])) == want
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    loads = got.groupby("shard")["size"].sum().sort_values()
    assert loads.iloc[-1] == got["size"].max()  # the very long text alone
    assert loads.iloc[-2] - loads.iloc[0] < 100
    assert sharding.shard_documents(no_docs, 5).count() == 0


def test_shards_stay_even_over_several_levels(spark):
    draw = random.Random(11)
    texts = ["x" * draw.randint(1, 2000) + str(i) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = sharding.shard_documents(docs, 5, groups_at_once=20)
    loads = [r["bytes"] for r in got.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(loads) == 5 and sum(loads) == sum(map(len, texts)) and max(loads) - min(loads) < 50


def test_differencing_beats_filling_the_emptiest():
    assert sorted(np.bincount(sharding.difference(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]
    sizes = np.random.default_rng(1).integers(1, 10_000, 2000)
    loads = np.bincount(sharding.difference(sizes, 7), sizes, minlength=7)
    assert loads.sum() == sizes.sum() and np.ptp(loads) <= 5


# Invented texts in the spelling habits of two languages.
_ENGLISH = ["the house with that thing", "they were thinking about the weather", "there is nothing with the other"]
_GERMAN = ["der schnelle zug nach münchen", "ich habe nicht schlecht geschlafen", "zwischen den häusern und straßen"]


def test_languages(spark):
    texts = [(i, " ".join(random.Random(i).choices(_ENGLISH if i % 2 else _GERMAN, k=6)), "en" if i % 2 else "de", "s")
             for i in range(60)]
    model = languages.learn_languages(spark.createDataFrame([*texts, (99, None, "en", "s"), (98, "?", None, "s")],
                                                            "doc_id long, text string, lang string, score string"))
    assert model.names == ["de", "en"]
    odd = [(1, None), (2, ""), (3, "123 ?!"), (4, _ENGLISH[1] * 3), (5, _GERMAN[2].upper()), (5, _GERMAN[2].upper()),
           (6, " ".join((_ENGLISH + _GERMAN) * 20))]
    got = languages.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in got][:6] == ["und", "und", "und", "en", "de", "de"]
    assert [r.score for r in got][:3] == [0, 0, 0]
    both = {x.lang: x.share for x in got[6].languages}
    assert set(both) == {"de", "en"} and 0.3 < both["en"] < 0.7
    nothing = languages.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert languages.language_mixture("some text", nothing) == {}


def test_learned_counts_equal_counts_of_each_text(spark):
    texts = [("en", _ENGLISH[0]), ("en", _ENGLISH[0]), ("de", _GERMAN[2] * 3), ("en", ""), ("de", "1 é? 2")]
    model = languages.learn_languages(spark.createDataFrame(texts, "lang string, text string").repartition(3))
    for row, (lang, share) in enumerate([("de", 0.4), ("en", 0.6)]):
        total = Counter()
        for text in (t for name, t in texts if name == lang):
            letters = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in f" {text} ".lower().encode())
            total.update(letters[i:i + 3] for i in range(len(letters) - 2))
        del total[b"   "]
        want = np.full(languages.BUCKETS, 0.5)
        for sequence, count in total.items():
            want[int.from_bytes(sequence, "big") * 2654435769 % 2**32 >> 19] += count
        assert model.shares[row] == pytest.approx(share)
        assert np.allclose(model.frequencies[row], want / want.sum())


def test_language_shares_reach_the_greatest_likelihood():
    """No share of two languages, tried in steps of a thousandth, explains the counts better."""
    draw = np.random.default_rng(2)
    for english in (0.1, 0.5, 0.8):
        likelihoods = draw.dirichlet(np.full(200, 0.2), 2).T + 1e-6
        counts = draw.multinomial(4000, likelihoods @ [english, 1 - english] / (likelihoods @ [english, 1 - english]).sum())
        shares, reached = languages._shares(counts, likelihoods, np.ones(2))
        tried = np.linspace(0.001, 0.999, 999)
        every = counts @ np.log(likelihoods @ np.array([tried, 1 - tried]))
        assert reached >= every.max() - 0.05 and abs(shares[0] - tried[every.argmax()]) < 0.01


@pytest.mark.parametrize("lang", ["en", None])
def test_language_stage_drops_only_texts_without_letters(spark, lang):
    rows = [(1, "some words", lang), (2, "12 ?!", lang), (3, None, lang), (4, "", lang), (5, "7 été", lang), (6, "語", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 6]


def test_language_stage_returns_the_documents_own_columns(spark):
    rows = [(7, "some words", "en", "own", ["x"], "mine")]
    docs = spark.createDataFrame(rows, "score long, text string, lang string, source string, languages array<string>, lang_pred string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == rows


def test_quality(spark):
    draw = random.Random(3)
    good = [(i, _text(draw, 40).capitalize() + ".") for i in range(0, 200, 2)]
    poor = [(i, "!! ".join(_text(draw, 40).upper().split())) for i in range(1, 200, 2)]
    described = quality.describe_texts(spark.createDataFrame([*good, *poor, (None, None), (999, "")], "doc_id long, text string"))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(7, None), (5000, 1)], "doc_id long, quality int")
    scored = quality.score_quality(described, quality.learn_quality(described, labels)).collect()
    assert len(scored) == 202 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == 1 - r.doc_id % 2 for r in scored if r.doc_id is not None and 100 <= r.doc_id < 200)
    unlearned = quality.learn_quality(described, labels.where("quality = 1"))
    assert {r.score for r in quality.score_quality(described, unlearned).collect()} == {0.5}


def test_quality_is_learned_from_every_label(spark):
    """Copies of two texts outnumber all others; only the last few show that a mark, rare among them, is poor."""
    width = len(quality.text_features(""))
    plain, marked = [0.0] * width, [0.0] * (width - 1) + [1.0]
    many = spark.range(30_000).select(F.col("id").alias("doc_id"), F.array(*map(F.lit, plain)).alias("features"))
    few = spark.range(30_000, 30_006).select(F.col("id").alias("doc_id"), F.array(*map(F.lit, marked)).alias("features"))
    described = many.union(few)
    labels = described.select("doc_id", F.when(F.col("doc_id") < 30_000, F.col("doc_id") % 2).otherwise(0).alias("quality"))
    model = quality.learn_quality(described, labels)
    features = np.array([plain] * 30_000 + [marked] * 6)
    good = np.append(np.arange(30_000) % 2, [0] * 6) == 1
    assert model.weights[-1] < 0
    assert np.allclose(model.weights, quality.learn_preferences(features[good], features[~good]).weights, rtol=1e-3)


def test_preferences_have_the_least_loss_over_all_pairs():
    """Among all directions and lengths of two weights, tried on a grid, none ranks the pairs better."""
    draw = np.random.default_rng(4)
    good, poor = draw.normal([1.0, 0.2], [1.0, 3.0], (80, 2)), draw.normal([0.0, 0.0], [1.0, 3.0], (60, 2))
    differences = (good[:, None] - poor[None]).reshape(-1, 2)

    def loss(weights):
        return np.logaddexp(0, -differences @ weights).mean()

    angles, lengths = np.linspace(0, 2 * np.pi, 120), np.linspace(0, 3, 60)
    least = min(loss(length * np.array([np.cos(a), np.sin(a)])) for a in angles for length in lengths)
    model = quality.learn_preferences(good, poor)
    assert loss(model.weights) <= least + 0.01
    every = np.concatenate([good, poor]) @ model.weights
    assert (every > model.threshold).sum() == len(good)
