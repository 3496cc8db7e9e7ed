"""Which tokens of two tokenizers stand for the same pieces of text.

Both tokenizers cut a text's bytes into tokens.  Where a token of either ends,
the text is cut into *groups*; tokens of one group are linked with each other.
How many documents link two token ids tells which id of one vocabulary best
stands for an id of the other.

All texts of a block are merged in lockstep: a pointer into each text's tokens
of either kind moves on in whichever list lags behind, one step for all texts at
once, and texts that are through leave the state.  Neither tokenizer joins
characters across a word's leading space, so tokens are looked up per word and
each different word is tokenized once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import materialize

#: How a byte-level vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that are merged together, about; a longer text makes a block of its own.
BLOCK_CHARS = 3_000_000
#: Different words that a worker remembers before it starts afresh.
KNOWN_WORDS = 300_000
#: Links looked at together.
LINK_SLICE = 2_000_000
#: Pairs of ids whose counts every executor holds (the most frequent); others are joined.
BROADCAST_PAIRS = 500_000

#: New words that are tokenized by one call.
_TOGETHER = 2000
_NONE = np.zeros(0, np.int64)
_RUN_OF_SPACE = re.compile(r" (?:\s|$)")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= [\s\S])")


def _byte_of_symbol() -> dict[str, int]:
    """The byte behind each symbol of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others, in order,
    for the characters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Words(dict):
    """Numbers of words seen so far, and their tokens by both tokenizers."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        symbol = _byte_of_symbol()
        model = json.loads(byte_level)
        special = {t["content"] for t in model.get("added_tokens", [])}
        ranks = {bytes(symbol[c] for c in token): rank
                 for token, rank in model["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes = [{rank: token for token, rank in ranks.items()}, {
            i: bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))}]
        self.vocabulary = [max(b) + 1 for b in self.bytes]
        self.length = [np.array([len(b.get(i, b"")) for i in range(n)])
                       for b, n in zip(self.bytes, self.vocabulary)]
        self.by_word = not any(b" " in p.lstrip(b" ") for p in self.bytes[1].values())
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.whole = np.zeros(0, bool)
        self.tokens = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.at = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def learn(self) -> None:
        """Tokenize the words met since the last call; they are stored without the leading space."""
        ids, sizes, whole = ([], []), ([], []), []
        # A space at a word's end could join the next word's; such words are tokenized alone.
        alone = [not w or w[-1].isspace() for w in self.new]
        first = 0
        while first < len(self.new):
            last = first + 1
            while not alone[first] and last < min(first + _TOGETHER, len(self.new)) and not alone[last]:
                last += 1
            self._tokenize(self.new[first:last], ids, sizes, whole)
            first = last
        for side in (0, 1):
            self.tokens[side] = np.concatenate([self.tokens[side], *ids[side]])
            self.at[side] = np.concatenate(
                [self.at[side], self.at[side][-1] + np.cumsum(np.concatenate([_NONE, *sizes[side]]))])
        self.whole = np.concatenate([self.whole, *whole])
        self.new = []

    def _tokenize(self, words: list[str], ids: tuple, sizes: tuple, whole: list) -> None:
        """Append the tokens of ``words``, their numbers, and whether they give the words' bytes."""
        text = " " + " ".join(words)
        ends = np.cumsum([1 + len(w.encode()) for w in words])
        found = [np.array(x, np.int32) for x in (self.first.encode_ordinary(text),
                                                 self.second.encode(text[1:], num_threads=1))]
        right, places = True, []
        for own, known, length in zip(found, self.bytes, self.length):
            right = right and b"".join([known[i] for i in own.tolist()]) == text.encode()
            upto = np.cumsum(length[own])
            places.append(np.searchsorted(upto, ends) + 1)
            right = right and bool((upto[places[-1] - 1] == ends).all())
        if not right and len(words) > 1:  # one of them is to blame
            half = len(words) // 2
            self._tokenize(words[:half], ids, sizes, whole)
            self._tokenize(words[half:], ids, sizes, whole)
            return
        whole.append(np.full(len(words), right))
        for side, (own, place) in enumerate(zip(found, places)):
            ids[side].append(own)
            sizes[side].append(np.diff(place, prepend=0) if right else np.array([len(own)]))


@lru_cache(maxsize=1)
def _words(byte_level: bytes, pieces: bytes) -> Words:
    return Words(byte_level, pieces)


def _split(text: str) -> list[str]:
    """Words of a text, each without the space before it; runs of white space stay together."""
    if _RUN_OF_SPACE.search(text) or text[0].isspace():
        return [w[1:] for w in _BEFORE_SPACE.split(" " + text)]
    return text.split(" ")


def _ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every run, one run after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def common_ends(first: np.ndarray, second: np.ndarray, first_at: np.ndarray, second_at: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of either kind at whose end a token of the other kind ends too.

    ``first`` and ``second`` are the ends of the tokens of all texts, which grow
    from text to text; ``first_at`` and ``second_at`` where each text's begin.
    """
    i, j, stop = first_at[:-1].copy(), second_at[:-1].copy(), first_at[1:]
    going = i < stop
    cuts = []
    while True:
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
        if not len(i):
            break
        a, b = first[i], second[j]
        cut = a == b
        cuts.append((i[cut], j[cut]))
        i += a <= b
        j += b <= a
        going = i < stop
    return tuple(np.sort(np.concatenate([np.zeros(0, np.int64), *side]))
                 for side in (zip(*cuts) if cuts else ((), ())))


def _links(ids: list[np.ndarray], cuts: tuple, text_of: np.ndarray, vocabulary: list[int]
           ) -> tuple[np.ndarray, np.ndarray]:
    """Different (text, id, id) of linked tokens as one number each, and how often they occur."""
    start = [np.concatenate([[0], c[:-1] + 1]) for c in cuts]
    size = [c + 1 - s for c, s in zip(cuts, start)]
    upto = np.cumsum(size[0] * size[1])
    found, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low in range(0, int(upto[-1]) if len(upto) else 0, LINK_SLICE):
        link = np.arange(low, min(low + LINK_SLICE, upto[-1]))
        group = np.searchsorted(upto, link, side="right")
        within = link - upto[group] + size[0][group] * size[1][group]
        a = start[0][group] + within // size[1][group]
        b = start[1][group] + within % size[1][group]
        key = (text_of[a] * vocabulary[0] + ids[0][a]) * vocabulary[1] + ids[1][b]
        for x, out in zip(np.unique(key, return_counts=True), (found, times)):
            out.append(x)
    if len(found) <= 2:
        return found[-1], times[-1]
    key, where = np.unique(np.concatenate(found), return_inverse=True)
    return key, np.bincount(where, np.concatenate(times)).astype(np.int64)


def _written(ids: list[np.ndarray], cuts: tuple, last: np.ndarray, largest: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Groups as text, ``1,2|3;4|5,6``: bytes, and where each text's end (``last``: its last token)."""
    names = np.array([str(i) for i in range(largest + 1)], "S")
    width = np.char.str_len(names)
    names = names.astype(f"S{names.itemsize + 1}").view(np.uint8).reshape(largest + 1, -1)
    group = [np.zeros(len(x), np.int64) for x in ids]
    for g, cut in zip(group, cuts):
        g[cut[:-1] + 1] = 1
        np.cumsum(g, out=g)
    # A group's tokens of the first kind come after all tokens of the groups before it.
    place = (np.arange(len(ids[0])) + np.concatenate([[0], cuts[1][:-1] + 1])[group[0]],
             np.arange(len(ids[1])) + cuts[0][group[1]] + 1)
    order = np.zeros(len(ids[0]) + len(ids[1]), np.int32)
    mark = np.full(len(order), ord(","), np.uint8)
    for own, at, cut, sign in zip(ids, place, cuts, "|;"):
        order[at] = own
        mark[at[cut]] = ord(sign)
    ends = place[1][last]
    mark[ends] = 0
    text = names[order]
    text[np.arange(len(order)), width[order]] = mark
    size = width[order] + (mark > 0)
    return text[text > 0], np.cumsum(size)[ends]


def _aligned(texts: list[str | None], words: Words) -> pa.Table:
    """Tokens, groups and links of a block of texts."""
    if len(words) > KNOWN_WORDS:
        words.forget()
    numbers, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text:
            own = list(map(words.__getitem__, _split(text) if words.by_word else [text]))
            sizes[i] = len(own)
            numbers.append(np.array(own, np.int32))
    words.learn()
    numbers = np.concatenate([np.zeros(0, np.int32), *numbers])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    broken = np.zeros(len(texts), bool)
    broken[text_of[~words.whole[numbers]]] = True
    kept = ~broken[text_of]
    numbers, text_of = numbers[kept], text_of[kept]
    ids, at, ends = [], [], []
    for tokens, start, length in zip(words.tokens, words.at, words.length):
        n = start[numbers + 1] - start[numbers]
        ids.append(tokens[_ragged(start[numbers], n)])
        per_text = np.bincount(text_of, n, len(texts)).astype(np.int64)
        at.append(np.concatenate([[0], np.cumsum(per_text)]))
        ends.append(np.cumsum(length[ids[-1]]))
    cuts = common_ends(*ends, *at)
    counts = [np.diff(a) for a in at]
    groups = np.diff(np.searchsorted(cuts[0], at[0]))
    first_text = np.repeat(np.arange(len(texts)), counts[0])
    key, times = _links(ids, cuts, first_text, words.vocabulary)
    pair, second = np.divmod(key, words.vocabulary[1])
    of, first = np.divmod(pair, words.vocabulary[0])
    links = pa.ListArray.from_arrays(
        np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (first, second, times)],
                                   ["a", "b", "times"]))
    offsets = np.zeros(len(texts) + 1, np.int64)
    data = np.zeros(0, np.uint8)
    if len(ids[0]):
        some = np.flatnonzero(counts[1])
        data, ends = _written(ids, cuts, at[1][some + 1] - 1, max(words.vocabulary))
        offsets[some + 1] = ends
        np.maximum.accumulate(offsets, out=offsets)
    written = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
    return pa.table([*[pa.array(x) for x in (*counts, groups)], written.cast(pa.string()), links],
                    names=["n_a", "n_b", "n_groups", "groups", "links"])


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    texts, first, size = column.to_pylist(), 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > BLOCK_CHARS:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text or "")
    yield first, texts[first:]


def align(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Align each text's tokens by a byte-level BPE (A) and a sentence-piece vocabulary (B).

    Both see the text after one space, and none of their special tokens.
    Returns per row: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups`` (``1,2|3;4|5,6``: ids of A and B, group by group) and ``links``
    (different pairs of linked ids ``a`` and ``b``, and how many ``times`` their
    tokens are linked).

    A null or empty text has no tokens, nor has one whose tokens don't give its
    bytes again, which happens where B changes characters.
    """
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        files = a.read(), b.read()

    def read(batches):
        words = _words(*files)
        for batch in batches:
            for first, texts in _blocks(batch.column("text")):
                for part in _aligned(texts, words).to_batches():
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(first, len(texts)), *part.columns],
                        [id_col, *part.schema.names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        read, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, "
              "n_groups long, groups string, links array<struct<a:int,b:int,times:int>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """Score each aligned text's links by the number of texts that have them.

    ``aligned`` comes from :func:`align` and may have other columns.  Its
    ``links`` give way to ``n_links``, ``n_best`` (links whose count no other
    link of the same A id exceeds, in any text) and ``count_sum`` (over links).
    """
    rows = materialize(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-texts")
    links = rows.select("__row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("texts"))
    counts = materialize(counts, "link-counts")
    highest = counts.groupBy("a").agg(F.max("texts").alias("highest"))
    counts = materialize(counts.join(highest, "a").select(
        "a", "b", "texts", (F.col("texts") == F.col("highest")).alias("best")), "link-counts")
    frequent = counts
    several = counts.count() > BROADCAST_PAIRS
    if several:
        frequent = materialize(counts.orderBy(F.desc("texts"), "a", "b").limit(BROADCAST_PAIRS),
                               "frequent-links")
    found = links.join(F.broadcast(frequent), ["a", "b"])
    if several:
        rare = links.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti")
        found = found.unionByName(rare.join(counts, ["a", "b"]))
    sums = found.groupBy("__row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    kept = [f"`{c}`" for c in aligned.columns if c != "links"]
    return rows.join(sums, "__row", "left").select(
        *kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")])
