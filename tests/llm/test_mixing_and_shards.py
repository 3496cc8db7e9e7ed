"""Source mixing, shards and archives on small tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from regiostat.llm import mixing, sharding, warc
from tests.llm import brute


def targets(sizes: dict, weights: list[float], share: float, most: float) -> dict:
    """Share out step by step, as one would by hand."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def test_sources_meet_their_targets(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join("w" * rnd.randint(0, 30)), rnd.choice(["a", "a", "a", "é", "Z", None]),
             "x") for i in range(3000)]
    rows += [(None, None, "empty", "x"), (1, rows[1][1], rows[1][2], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mix_sources(docs, [3, 1, 2]).collect()
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(brute.words(text))
    want = targets(sizes, [3, 1, 2], 1.5, 2)
    assert len(got) == len(rows)
    assert {r["source_size"]: round(r["target"], 6) for r in got} == \
        {sizes[s]: round(want[s], 6) for s in sizes}
    for source in sizes:
        taken = sum(r["taken"] for r in got if r["source_size"] == sizes[source])
        assert abs(taken - want[source]) <= 15.5
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    again = mixing.mix_sources(docs.repartition(7), [3, 1, 2]).collect()
    assert sorted(got, key=str) == sorted(again, key=str)
    copies = mixing.take_copies(docs, [3, 1, 2])
    assert copies.columns == docs.columns
    assert copies.count() == sum(r["copies"] for r in got)
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0


def test_another_shard_takes_rows_only_into_itself(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 100)
    docs = spark.range(6000).select(F.when(F.col("id") > 9, F.col("id")).alias("doc_id"),
                                    F.lit("é").alias("text"), F.lit(1).alias("shard"))
    rows = sharding.assign_shards(docs, [1, 1, 2]).collect()
    by_shard = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert [round(len(s) / 6000, 1) for s in by_shard] == [0.2, 0.2, 0.5] or \
        all(abs(len(s) / 6000 - w) < 0.03 for s, w in zip(by_shard, (0.25, 0.25, 0.5)))
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    assert {r["size"] for r in rows} == {3}
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
    assert sharding.assign_shards(docs.limit(0), [1, 1]).count() == 0


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    monkeypatch.setattr(warc, "_READ", 700)
    rows = [(i, f"http://h/{i}", f"<p>é {i % 7}</p>\r\n\r\nWARC/1.1\r\n\r\n" * (i % 7 + 1))
            for i in range(40)]
    rows += [(50, None, None), (51, "a\r\nb: c", ""), (None, "u", "only"), (7, "again", rows[7][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = warc.archive_pages(pages).collect()
    assert len(got) == len(rows)
    whole: dict = {}
    for i, _, html in rows:
        whole[html or ""] = max(whole.get(html or "", -1), -1 if i is None else i)
    texts = {i: html or "" for i, _, html in rows}
    for r in got:
        html = texts[r["page"]]
        assert r["payload_bytes"] == len(html.encode())
        assert r["payload_digest"] == warc.payload_digest(html.encode())
        if r["page"] is None or r["page"] == whole[html]:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("response", None, html)
        else:
            assert (r["record_type"], r["refers_to"]) == ("revisit", whole[html])
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_a_cut_archive_is_reported():
    record = warc.make_record(1, "u", b"payload")
    assert len(list(warc.records(iter([record[:9], record[9:] + record])))) == 2
    with pytest.raises(ValueError, match="ends inside a record"):
        list(warc.records(iter([record[:-5]])))
