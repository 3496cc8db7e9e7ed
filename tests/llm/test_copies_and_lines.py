"""Exact copies, boilerplate lines and benchmark passages on small tables."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from regiostat.llm import decontaminate, exact_copies, line_dedup
from tests.llm import brute


def test_copies_with_long_and_short_keys(spark):
    rows = [(1, "a"), (5, "a"), (5, "a"), (2, None), (3, ""), (None, "b"), (None, "b"), (7, "c"),
            (8, "A"), *((100 + i, f"text {i % 40}") for i in range(120))]
    docs = spark.createDataFrame([(*r, "k", 0) for r in rows],
                                 "doc_id long, text string, key string, row int").repartition(4)
    by_text: dict = {}
    for i, t in rows:
        by_text.setdefault(t or "", []).append(i)
    for bits in (64, 3):  # with 3 bits most keys collide
        got = exact_copies.exact_copies(docs, key_bits=bits, capacity=10).collect()
        assert len(got) == len(rows)
        assert sum(r["kept"] for r in got) == len(by_text)
        want = {hashlib.sha256(t.encode()).hexdigest():
                (max((i for i in ids if i is not None), default=None), len(ids))
                for t, ids in by_text.items()}
        assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in got} == want
        assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_the_index_chains_texts_that_share_a_key(spark, monkeypatch):
    rows = [(7, "x", 1), (7, "y", 2), (7, "x", 3), (7, "x", None), (-9, "z", 4)]
    texts = spark.createDataFrame(rows, "key long, text string, id int").select(
        "*", F.sha2("text", 256).alias("digest"), F.monotonically_increasing_id().alias("row"))
    for most in (exact_copies.BROADCAST_KEYS, 0):
        monkeypatch.setattr(exact_copies, "BROADCAST_KEYS", most)
        got = exact_copies.build_index(texts.repartition(3), capacity=1).collect()
        assert {(r["key"], r["digest"][:4], r["rows"], r["best"]["id"]) for r in got} == {
            (k, hashlib.sha256(t.encode()).hexdigest()[:4], n, best)
            for k, t, n, best in [(7, "x", 3, 3), (7, "y", 1, 2), (-9, "z", 1, 4)]}
        assert sorted((r["key"], r["link"]) for r in got) == [(-9, 0), (7, 0), (7, 1)]


def test_buckets_double_until_none_is_overfull(spark):
    keys = spark.range(3000).select(F.when(F.col("id") < 1000, F.lit(7).cast("long"))
                                    .otherwise(F.shiftright(F.xxhash64("id"), 6)).alias("key"))
    sizes = exact_copies.with_buckets(keys, capacity=50).groupBy("depth", "prefix").agg(
        F.count("key").alias("n"), F.countDistinct("key").alias("keys")).collect()
    assert sum(r["n"] for r in sizes) == 3000
    assert all(r["n"] <= 50 or r["keys"] == 1 for r in sizes)


def test_lines_go_by_their_share_of_the_host(spark):
    rows = [(i, "big", f"menu\n own {i}\n\n{'some' if i < 2 else 'rest'}") for i in range(10)]
    rows += [(20, "small", "menu\nown"), (21, None, "menu"), (22, "big", None)]
    pages = spark.createDataFrame(rows, "page_id int, host string, text string")
    got = {r["page_id"]: r for r in line_dedup.drop_boilerplate(
        pages, F.col("host"), F.col("text"), max_ratio=0.5, min_pages=3).collect()}
    assert got[0]["text"] == "own 0\nsome" and got[5]["text"] == "own 5"
    assert (got[5]["n_lines"], got[5]["n_dropped"]) == (3, 2)
    assert got[20]["text"] == "menu\nown" and got[21]["text"] == "menu"
    assert (got[22]["text"], got[22]["n_lines"]) == ("", 0)


def test_a_site_of_few_pages_loses_the_lines_it_repeats(spark):
    pages = spark.createDataFrame([(i, "few", f"menu\nown {i}") for i in range(4)]
                                  + [(9, "one", "menu\nown")], "page_id int, host string, text string")
    got = {r["page_id"]: r["text"] for r in
           line_dedup.drop_boilerplate(pages, F.col("host"), F.col("text")).collect()}
    assert got == {**{i: f"own {i}" for i in range(4)}, 9: "menu\nown"}


def test_html_lines_hide_what_is_not_shown(spark):
    page = "<html><head><title>t</title></head><body><p>a <b>b</b></p><script>x<y</script>" \
           "<!-- c --><li>d<li>e</body></html>"
    row = spark.createDataFrame([(page,)], "h string").select(line_dedup.html_lines(F.col("h")))
    assert [x.strip() for x in row.first()[0].split("\n") if x.strip()] == ["a b", "d", "e"]


def test_edit_distance_equals_the_table_method():
    rnd = random.Random(3)
    for _ in range(200):
        item = "".join(rnd.choices("abc", k=rnd.randint(1, 90)))
        text = "".join(rnd.choices("abc", k=rnd.randint(0, 120)))
        assert decontaminate.best_match(item, text)[0] == brute.fewest_edits(item, text)


def test_a_quoted_later_piece_does_not_hide_an_item_at_the_start():
    rnd = random.Random(5)
    item = "".join(rnd.choices("abcdefgh", k=600))
    edits = int(len(item) * 0.05)
    parts = [piece for _, piece in decontaminate.pieces(item, edits)]
    changed = "x" + parts[0][1:] + "".join(parts[1:])
    # The sixth piece, quoted first, puts the start of its window before the text's.
    text = parts[5] + " " + changed
    assert [key for key, *_ in decontaminate.Finder([("i", item)], 0.05, 50).find(text)] == ["i"]


def test_items_are_found_up_to_their_edits(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 150)
    rnd = random.Random(4)
    items = ["".join(rnd.choices("abcdefgh ", k=rnd.randint(60, 120))) for _ in range(6)]
    texts = [None, "", " ".join(items)]
    for item in items:
        for edits in range(0, 12, 2):
            changed = list(item)
            for _ in range(edits):
                changed[rnd.randrange(len(changed))] = rnd.choice("xyz")
            texts.append("Before  " + "".join(changed).upper() + "\nafter")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (8, "short"), (9, None)],
                                  "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in
           decontaminate.contaminated(docs, bench).collect()}
    want = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(map(decontaminate.normalise, items)):
            edits = brute.fewest_edits(item, decontaminate.normalise(text))
            if edits <= int(len(item) * 0.05):
                want[i, j] = edits
    assert got == want and len(want) > 12
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    question = "Who wrote Os Lusíadas?"
    bench = spark.createDataFrame(
        [(1, question), (2, "a b"), (3, "the cat sat"), (4, ""), (5, None), (6, "no")],
        "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"Quiz. {question.upper()}\nCamões."), (2, "Who wrote Os Lusiadas?"),
         (3, "See the  cat sat."), (4, "the cat sats, breathe cat sat"), (5, "a b no"),
         (6, "the cat sat")], "doc_id long, text string")
    found = decontaminate.contaminated(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 1, 0), (3, 3, 0), (6, 3, 0)]
