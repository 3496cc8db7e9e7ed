"""The exact Jaccard join against comparing all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from regiostat.llm import set_join
from tests.llm import brute

SCHEMA = "doc_id long, text string, name string, size long"


def variants(seed: int) -> dict[int, str | None]:
    """Made-up texts: chains of edited copies, short texts, and odd rows."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts, number = {}, 0
    for _ in range(12):
        words = rnd.choices(vocabulary, k=rnd.choice([4, 9, 30, 80, 200, 600]))
        for _ in range(rnd.choice([1, 2, 12])):
            texts[number] = " ".join(words)
            number += 1
            words = list(words)
            for _ in range(rnd.randint(0, max(1, len(words) // 40))):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
    odd = [None, "", " \t\n", "one", "ONE", "one two", "one  two", "é É", "x " * 5000, "x x x"]
    return texts | {number + i: t for i, t in enumerate(odd)}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_groups_equal_comparing_all_pairs(spark, words, percent):
    texts = variants(words)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(5)
    got = set_join.near_duplicates(docs, words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == \
        brute.groups(texts, words, percent)


def test_buckets_searched_in_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BUCKET_SETS", 3)
    monkeypatch.setattr(set_join, "BLOCK_BYTES", 5000)
    texts = variants(8)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    got = set_join.near_duplicates(docs, 3, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == \
        brute.groups(texts, 3, 80)


def test_every_text_counts_for_what_is_common(spark):
    # 12 of 12,000 made-up texts share a shingle: just enough, if none is left out.
    texts = [(f"shared passage {i}" if i % 1000 == 7 else f"text number {i}",) for i in range(12_000)]
    df = spark.createDataFrame(texts, "text string").repartition(5)
    common = set_join._common_elements(df.selectExpr("text", "xxhash64(text) text_key"), 2, 12_000, 24_000)
    shingles = [set_join.shingle_sets(*next(set_join.text_blocks(pa.array([t])))[1:], 2)[0]
                for t in ("shared passage", "text number", "passage 7", "number 8")]
    assert [bool(common[set_join._counter(s, len(common))][0]) for s in shingles] == [True, True, False, False]


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    rows = [(2, text, "x", 1), (1, text, "x", 1), (1, text, "x", 1), (None, text, "x", 1),
            (3, None, None, None), (3, None, None, None), (None, "alone here", "y", 2)]
    kept = set_join.keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "name", "size"]
    assert sorted(kept.collect(), key=str) == sorted(
        spark.createDataFrame([rows[1], rows[4], rows[5], rows[6]], SCHEMA).collect(), key=str)
    none = spark.createDataFrame([], SCHEMA)
    assert set_join.keep_one_per_group(none).count() == 0
    assert set_join.near_duplicates(none).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_a_cut_has_shares_for_every_difference(percent):
    edges = set_join.band_edges(percent, 5000)
    for low, high in zip(edges, edges[1:]):
        for sets in (1, 10_000, 10 ** 9):
            band = set_join.allocate(percent, low, high - 1, sets)
            assert band.exact >= 0
            assert band.exact + 2 * band.fuzzy - band.spare > \
                set_join.most_differences(percent, 2 * (high - 1))
