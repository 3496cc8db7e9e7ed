"""Aligned tokens against each tokenizer's own output and a plain merge."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from regiostat.llm import token_alignment

PARTS = ["a", "the ", "  ", "\n", " \n \n", "\t", "é", "ﬁ", "漢字", "👍🏽", "<s>", "<|endoftext|>", "▁",
         "don't", "123", " ", "　", "=====", "\x1c", "x" * 30, "́", "token"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def plain(files):
    """Groups of a text: lists of (ids of A, ids of B)."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    symbols = token_alignment._byte_of_symbol()

    def groups(text):
        raw = f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        as_bytes = ([bytes(symbols[c] for c in first.id_to_token(i)) for i in a],
                    [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in zip(b, map(second.id_to_piece, b))])
        if not text or any(b"".join(x) != raw for x in as_bytes):
            return []
        ends = [list(accumulate(map(len, x))) for x in as_bytes]
        out, low = [], 0
        for high in sorted(set(ends[0]) & set(ends[1])):
            out.append(tuple([i for i, e in zip(ids, own) if low < e <= high]
                             for ids, own in zip((a, b), ends)))
            low = high
        return out

    return groups


def made_up_texts(number, seed):
    rng = random.Random(seed)
    return [None, "", " ", "  ", "a  b", "▁x", "same", "same"] + [
        "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 25))) for _ in range(number)]


@pytest.mark.parametrize("held", [40, 500_000])
def test_equals_a_plain_merge(spark, monkeypatch, files, plain, held):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", held)
    texts = made_up_texts(150, seed=5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = token_alignment.align(docs.withColumn("links", F.lit(1)), *files)
    got = token_alignment.count_links(aligned).collect()
    groups = [plain(t) for t in texts]
    links = [Counter((a, b) for own in g for a in own[0] for b in own[1]) for g in groups]
    counts = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    assert len(got) == len(texts)
    for r in got:
        g, own = groups[r["doc_id"]], links[r["doc_id"]]
        written = ";".join("|".join(",".join(map(str, x)) for x in pair) for pair in g)
        assert r["groups"] == written
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (
            sum(len(x[0]) for x in g), sum(len(x[1]) for x in g), len(g))
        assert r["n_links"] == sum(own.values())
        assert r["count_sum"] == sum(n * counts[p] for p, n in own.items())
        assert r["n_best"] == sum(n for p, n in own.items() if counts[p] == highest[p[0]])


def test_many_small_blocks_agree_with_one(monkeypatch, files):
    words = token_alignment.Words(*[open(f, "rb").read() for f in files])
    texts = made_up_texts(80, seed=9)
    whole = token_alignment._aligned(texts, words).to_pylist()
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 10)
    monkeypatch.setattr(token_alignment, "LINK_SLICE", 7)
    for i, text in enumerate(texts):
        assert token_alignment._aligned([text], words).to_pylist() == [whole[i]]


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.count_links(token_alignment.align(docs, *files)).count() == 0
