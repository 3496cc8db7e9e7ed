"""Scoring texts with a word-pair model, held as a weighted backoff automaton.

A state is what the model remembers: the last word, or the start of a text.  An
arc reads a word that followed the state's word in training and adds its log
probability.  For any other word the state's failure arc, which adds a backoff
weight, leads to the state that remembers nothing; that one has an arc for every
word.  After ``h``, seen ``c(h)`` times, the word ``w`` has the probability
``(n(h, w) + PRIOR * p(w)) / (c(h) + PRIOR)`` (a Dirichlet prior), so the backoff
weight needs only the count of ``h``.

Every pair of training words has its arc, with its exact count.  The tasks get the
:data:`COMMON_WORDS` most frequent words and the arcs among the :data:`STATES` first
of them; both are bounded whatever the corpus.  All other pairs, and the counts of
rare words, are dealt to buckets together with the texts that ask for them.  The
number of buckets grows with the corpus.  A pair with a common second word is dealt
by the pair, one with a rare second word by that word, whose count is then the sum
over its pairs.  A block of texts asks once for a pair that it repeats, and keeps to
itself which of its texts hold it, so the most frequent pair fills no bucket.

Words and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from regiostat.llm.hashing import hashed_words, mix, text_blocks
from regiostat.session import materialize

COMMON_WORDS = 1 << 18
#: Words whose arcs among each other are sent to every task, at most ``(STATES + 1) ** 2``.
STATES = 1023
#: Weight of single words against pairs, in occurrences of the first word.
PRIOR = 1000.0
#: Training words per bucket of pairs.
BUCKET_TOKENS = 2_000_000
_COUNT_AT_ONCE = 4_000_000
_PAIRS_AT_ONCE = 2_000_000
_ASK_AT_ONCE = 1_000_000
#: A pair that occurs so often in the texts asked about at once is asked for once.
_OFTEN = 8
#: Places, from the end, of rare words and of a text's end behind the common words.
_RARE, _END = -2, -1


class Unigrams(NamedTuple):
    """What the probability of a single word needs besides its own count."""

    tokens: int
    distinct: int
    texts: int
    discount: float

    def log(self, n):
        """Log10 probability of a word seen ``n`` times; unseen words share what is discounted."""
        seen = np.log10(np.maximum(n - self.discount, 1e-9) / max(self.tokens, 1))
        unseen = math.log10(max(self.discount * self.distinct, 1) / max(self.tokens, 1))
        return np.where(n > 0, seen, min(unseen, 0.0))

    def log_plus_one(self, n):
        """Log10 of the add-one estimate, with one more word for all that is unseen."""
        return np.log10((n + 1) / (self.tokens + self.distinct + 1))

    def log_pair(self, pairs, n):
        """What ``pairs`` occurrences add to the log of backing off to a word seen ``n`` times."""
        return np.log10(1 + pairs / (PRIOR * 10 ** self.log(n)))


def backoff_log(n):
    """Log10 weight of the failure arc of a word seen ``n`` times."""
    return np.log10(PRIOR / (n + PRIOR))


class Automaton(NamedTuple):
    unigrams: Unigrams
    words: np.ndarray      # hashes of the common words, sorted
    counts: np.ndarray     # their counts
    states: np.ndarray     # their states; STATES for a word that is none
    arcs: np.ndarray       # state * (STATES + 1) + word's state, sorted
    arc_logs: np.ndarray   # what each adds to the log of backing off
    buckets: int           # how many the other pairs are dealt to


def _discount(once: int, twice: int) -> float:
    """Absolute discount from the numbers of events seen once and twice."""
    return once / (once + 2 * twice) if once and twice else 0.5


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts."""

    def read(batches):
        held, size = [], 0

        def counted():
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)],
                                              ["word", "n"])

        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                held.append(hashed_words(data, offsets)[0])
                size += len(held[-1])
                if size >= _COUNT_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return texts.select("text").mapInArrow(read, "word long, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _places(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands among the sorted words, and whether it is there."""
    if not len(words):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), dtype=bool)
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return place, words[place] == hashes


def _is_word(at: np.ndarray) -> np.ndarray:
    """Which tokens of a block are words; each text has one more, its end."""
    is_word = np.ones(at[-1] + len(at) - 1, dtype=bool)
    is_word[at[1:] + np.arange(len(at) - 1)] = False
    return is_word


def _steps(hashes: np.ndarray, at: np.ndarray, words: np.ndarray, states: np.ndarray
           ) -> tuple[np.ndarray, ...]:
    """The path of every text of a block through the states.

    Returns for each token (words, and one end per text): the state before it
    and the token's own state, and for each word its place and whether it is
    common.  State 0 is a text's start and its end.
    """
    place, common = _places(words, hashes)
    token = np.zeros(len(hashes) + len(at) - 1, np.int64)
    token[_is_word(at)] = np.where(common, states[place] if len(words) else 0, STATES)
    before = np.zeros_like(token)
    before[1:] = token[:-1]
    return before, token, place, common


def pair_counts(texts: DataFrame, words: np.ndarray, states: np.ndarray) -> DataFrame:
    """``arc`` and ``n``: how often each state is followed by each other one."""

    def read(batches):
        for batch in batches:
            total = np.zeros((STATES + 1) ** 2, np.int64)
            for _, data, offsets in text_blocks(batch.column(0)):
                before, token, *_ = _steps(*hashed_words(data, offsets), words, states)
                total += np.bincount(before * (STATES + 1) + token, minlength=len(total))
            arcs = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(arcs), pa.array(total[arcs])], ["arc", "n"])

    return texts.select("text").mapInArrow(read, "arc long, n long") \
        .groupBy("arc").agg(F.sum("n").alias("n"))


def build(texts: DataFrame, counts: DataFrame) -> Automaton:
    """The automaton for texts and their :func:`word_counts` (written once by the caller)."""
    # How many words are seen n times: a short table even for a huge vocabulary.
    spectrum = {r["n"]: r["words"] for r in
                counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).collect()}
    ends = texts.count()
    unigrams = Unigrams(sum(n * k for n, k in spectrum.items()) + ends,
                        sum(spectrum.values()) + (ends > 0), ends,
                        _discount(spectrum.get(1, 0), spectrum.get(2, 0)))
    least, room = 1 + max(spectrum, default=0), COMMON_WORDS
    for n in sorted(spectrum, reverse=True):
        room -= spectrum[n]
        if room < 0:
            break
        least = n
    common = counts.where(F.col("n") >= least).toPandas()
    common["word"] = common["word"].to_numpy(np.int64).view(np.uint64)
    common = common.sort_values("word")
    words, n = common["word"].to_numpy(), common["n"].to_numpy(np.int64)
    states = np.full(len(words), STATES)
    first = np.lexsort((words, -n))[:STATES - 1]
    states[first] = np.arange(1, len(first) + 1)

    arcs = pair_counts(texts, words, states).toPandas().sort_values("arc")
    arc, seen = arcs["arc"].to_numpy(np.int64), arcs["n"].to_numpy(np.float64)
    before, after = arc // (STATES + 1), arc % (STATES + 1)
    real = (before < STATES) & (after < STATES)
    of = np.zeros(STATES)
    of[states[first]], of[0] = n[first], ends
    return Automaton(unigrams, words, n, states, arc[real],
                     unigrams.log_pair(seen[real], of[after[real]]),
                     1 + unigrams.tokens // BUCKET_TOKENS)


class _Pairs(NamedTuple):
    """Pairs of a block that have no arc in the automaton."""

    at: np.ndarray      # which tokens they end with
    keys: np.ndarray
    places: np.ndarray  # of the second word among the common ones; _RARE, or _END
    words: np.ndarray   # the second word

    def buckets(self, number: int) -> np.ndarray:
        dealt = np.where(self.places == _RARE, mix(self.words), self.keys)
        return (dealt % np.uint64(number)).astype(np.int64)


def _other_pairs(hashes, is_word, before, token, place, common) -> _Pairs:
    words = np.zeros(len(token) + 1, np.uint64)
    words[1:][is_word] = hashes
    places = np.full(len(token), _END, np.int32)
    places[is_word] = np.where(common, place, _RARE)
    at = np.flatnonzero((before == STATES) | (token == STATES))
    return _Pairs(at, mix(mix(words[at]) + words[at + 1]), places[at], words[at + 1])


def _dealt(buckets: np.ndarray, keys: np.ndarray, columns: dict[str, np.ndarray],
           rare: np.ndarray, words: np.ndarray, kind: pa.Schema) -> pa.RecordBatch:
    """One row per bucket, with its part of every column as bytes; all but hashes are compressed."""
    order = np.argsort(buckets, kind="stable")
    used, first = np.unique(buckets[order], return_index=True)
    parts = [order[a:b] for a, b in zip(first, [*first[1:], len(order)])]
    made = {name: [pa.compress(x[p].tobytes(), "zstd", asbytes=True) for p in parts]
            for name, x in columns.items()}
    made["keys"] = [keys[p].tobytes() for p in parts]
    made["words"] = [words[p[rare[p]]].tobytes() for p in parts]
    made["bucket"] = used
    return pa.RecordBatch.from_arrays(
        [pa.array(made[f.name], f.type) if f.name in made else pa.nulls(len(used), f.type)
         for f in kind], schema=kind)


def _count_pairs(batches, model: Automaton, kind: pa.Schema):
    """Pairs of training texts: how often each occurs in a few million words."""
    held, size = [], 0

    def counted():
        pairs = _Pairs(*map(np.concatenate, zip(*held)))
        _, first, n = np.unique(pairs.keys, return_index=True, return_counts=True)
        order = np.argsort(pairs.places[first], kind="stable")  # sorted places compress well
        first, n = first[order], n[order].astype(np.uint32)
        pairs = _Pairs(*(x[first] for x in pairs))
        return _dealt(pairs.buckets(model.buckets), pairs.keys, {"n": n, "places": pairs.places},
                      pairs.places == _RARE, pairs.words, kind)

    for batch in batches:
        for _, data, offsets in text_blocks(batch.column("text")):
            hashes, at = hashed_words(data, offsets)
            held.append(_other_pairs(hashes, _is_word(at),
                                     *_steps(hashes, at, model.words, model.states)))
            size += len(held[-1].keys)
            if size >= _PAIRS_AT_ONCE:
                yield counted()
                held, size = [], 0
    if size:
        yield counted()


def _asks_once(keys: np.ndarray, rows: np.ndarray, rare: np.ndarray, free: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs to ask for, when each frequent one is asked for once.

    The pair asked for gets a row number of its own, from ``free`` on (set in
    ``rows``).  Also returned: the texts' rows that hold a frequent pair, above
    the row number that the pair got.
    """
    plain = np.flatnonzero(~rare)
    _, first, which, n = np.unique(keys[plain], return_index=True, return_inverse=True,
                                   return_counts=True)
    frequent = n >= _OFTEN
    number = (free + np.cumsum(frequent) - 1).astype(np.int32)
    held = frequent[which]
    often = np.stack([rows[plain[held]], number[which[held]]])
    asks = np.ones(len(keys), dtype=bool)
    asks[plain[held]] = False
    once = plain[first[frequent]]
    asks[once], rows[once] = True, number[frequent]
    return np.flatnonzero(asks), often


def _ask(batches, model: Automaton, kind: pa.Schema):
    """Per text what the automaton knows, and the pairs and rare words that it doesn't."""
    unigrams = model.unigrams
    held, size, block, last = [], 0, 0, 0

    def asked():
        keys, rows, rare, words, buckets = map(np.concatenate, zip(*held))
        rows = (rows - block).astype(np.int32)
        asks, often = _asks_once(keys, rows, rare, last - block + 1)
        made = _dealt(buckets[asks], keys[asks], {"rows": rows[asks], "rare": rare[asks]},
                      rare[asks], words[asks], kind)
        yield made.set_column(kind.get_field_index("block"), kind.field("block"),
                              pa.array(np.full(len(made), block)))
        if often.size:
            made = {"bucket": [block % model.buckets], "block": [block],
                    "often": [zlib.compress(often.tobytes(), 1)]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(made.get(f.name, [None]), f.type) for f in kind], schema=kind)

    for batch in batches:
        for first, data, offsets in text_blocks(batch.column("text")):
            hashes, at = hashed_words(data, offsets)
            texts = len(at) - 1
            before, token, place, common = _steps(hashes, at, model.words, model.states)
            owner, is_word = np.repeat(np.arange(texts), np.diff(at) + 1), _is_word(at)
            n = np.full(len(token), float(unigrams.texts))
            n[is_word] = np.where(common, model.counts[place] if len(model.counts) else 0, 0)
            left = np.roll(n, 1)
            left[at[:-1] + np.arange(texts)] = unigrams.texts
            here = np.ones(len(token), dtype=bool)
            here[is_word] = common
            score = backoff_log(left) + np.where(here, unigrams.log(n), 0)
            arc, there = _places(model.arcs, before * (STATES + 1) + token)
            score[there] += model.arc_logs[arc[there]]
            base = np.where(here, unigrams.log_plus_one(n), 0)
            rows = batch.slice(first, texts)
            row = rows.column("row").to_numpy()
            block, last = int(block if held else row[0]), int(row[-1])
            made = {"bucket": pa.array(row % model.buckets), "row": rows.column("row"),
                    "block": pa.array(np.full(texts, block)),
                    "id": rows.column("id"), "n_tokens": pa.array(np.diff(at) + 1),
                    "n_known": pa.array(np.bincount(owner[here & (n > 0)], minlength=texts)),
                    "base": pa.array(np.bincount(owner, weights=base, minlength=texts)),
                    "score": pa.array(np.bincount(owner, weights=score, minlength=texts))}
            yield pa.RecordBatch.from_arrays(
                [made[f.name].cast(f.type) if f.name in made else pa.nulls(texts, f.type)
                 for f in kind], schema=kind)
            pairs = _other_pairs(hashes, is_word, before, token, place, common)
            held.append((pairs.keys, row[owner[pairs.at]], pairs.places == _RARE, pairs.words,
                         pairs.buckets(model.buckets)))
            size += len(pairs.keys)
            if size >= _ASK_AT_ONCE:
                yield from asked()
                held, size = [], 0
    if size:
        yield from asked()


def _hashes(group: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(
        np.frombuffer(x.as_buffer(), np.uint64) for x in group[column])])


def _unpacked(group: pa.Table, column: str, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *(
        np.frombuffer(pa.decompress(x.as_buffer(), k.as_buffer().size // 8 * size, "zstd"), kind)
        for x, k in zip(group[column], group["keys"]))])


def _answer(group: pa.Table, model: Automaton, kind: pa.Schema) -> pa.Table:
    """The texts of a bucket as they came, and what its pairs and rare words add to others."""
    unigrams = model.unigrams
    known = group.filter(pc.is_valid(group["n"]))
    asked = group.filter(pc.is_valid(group["rows"]))
    texts = group.filter(pc.is_null(group["keys"])).select(kind.names).cast(kind)
    if not len(asked):
        return texts

    # All pairs with a rare second word are here, so their sum is its count.
    keys, n = _hashes(known, "keys"), _unpacked(known, "n", np.uint32)
    places = _unpacked(known, "places", np.int32)
    rare, which = np.unique(_hashes(known, "words"), return_inverse=True)
    rare_n = np.bincount(which, weights=n[places == _RARE], minlength=len(rare))
    of = np.append(model.counts, [0, unigrams.texts])[places].astype(np.float64)
    of[places == _RARE] = rare_n[which]
    keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
    adds = unigrams.log_pair(np.bincount(which, weights=n, minlength=len(keys)), of[first])

    # Rows are numbered within their block; each record asks for one block.
    record = np.repeat(np.arange(len(asked)), pc.binary_length(asked["keys"]).to_numpy() // 8)
    rows = record << 32 | _unpacked(asked, "rows", np.int32)
    is_rare = _unpacked(asked, "rare", np.bool_)
    at, there = _places(keys, _hashes(asked, "keys"))
    score = np.zeros(len(rows))
    score[there] = adds[at[there]]
    at, there = _places(rare, _hashes(asked, "words"))
    alone = np.zeros(len(at))
    alone[there] = rare_n[at[there]]
    score[is_rare] += unigrams.log(alone) + backoff_log(alone)
    rows, which = np.unique(rows, return_inverse=True)
    rare_at = which[is_rare]
    sums = np.stack([np.bincount(rare_at[alone > 0], minlength=len(rows)),
                     np.bincount(rare_at, weights=unigrams.log_plus_one(alone), minlength=len(rows)),
                     np.bincount(which, weights=score, minlength=len(rows))])
    cuts = np.searchsorted(rows, np.arange(len(asked) + 1) << 32)
    rows &= 2 ** 32 - 1
    made = {"block": asked["block"].to_numpy(),
            "sums": [np.vstack([rows[a:b], sums[:, a:b]]).tobytes() for a, b in zip(cuts, cuts[1:])]}
    return pa.concat_tables([texts, pa.Table.from_arrays(
        [pa.array(made[f.name], f.type) if f.name in made else pa.nulls(len(asked), f.type)
         for f in kind], schema=kind)])


def _total(group: pa.Table, kind: pa.Schema) -> pa.Table:
    """The texts of a block with all that the buckets add to them."""
    texts = group.filter(pc.is_valid(group["row"]))
    at = texts["row"].to_numpy() - texts["block"].to_numpy()
    answers = [np.frombuffer(x.as_buffer()).reshape(4, -1) for x in group["sums"].drop_null()]
    sums = np.zeros((3, 1 + int(max([at.max(), *(x[0].max() for x in answers)]))))
    for added in answers:
        sums[:, added[0].astype(np.int64)] += added[1:]
    for x in group["often"].drop_null():
        rows, pairs = np.frombuffer(zlib.decompress(x.as_buffer()), np.int32).reshape(2, -1)
        sums[2] += np.bincount(rows, weights=sums[2, pairs], minlength=sums.shape[1])
    for name, more in zip(("n_known", "base", "score"), sums[:, at]):
        texts = texts.set_column(texts.column_names.index(name), name,
                                 pa.array(texts[name].to_numpy() + more))
    return texts.select(kind.names).cast(kind)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all ``docs`` under a model of the ``training`` rows.

    A text is its words (A-Z as a-z) and one end.  Returns per row of ``docs``:
    its id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with add-one counts) and
    ``score`` (the automaton's).  A null or empty text is just its end.
    Repeated rows are scored each, and count as often as they occur in
    training.  Without training rows nothing is known and every token has the
    same probability.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    learned = training.select(text)
    counts = materialize(word_counts(learned), "word-counts")
    model = build(learned, counts)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text)
    result = StructType([StructField("id", rows.schema["id"].dataType), StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                         StructField("base", DoubleType()), StructField("score", DoubleType())])
    answer = StructType([StructField("block", LongType()), StructField("row", LongType()),
                         *result.fields, StructField("sums", BinaryType()),
                         StructField("often", BinaryType())])
    dealt = StructType([StructField("bucket", LongType()), *answer.fields,
                        *[StructField(c, BinaryType())
                          for c in ("keys", "n", "places", "rows", "rare", "words")]])
    result_kind, answer_kind, dealt_kind = map(to_arrow_schema, (result, answer, dealt))
    pairs = learned.mapInArrow(lambda x: _count_pairs(x, sent.value, dealt_kind), dealt)
    asked = rows.mapInArrow(lambda x: _ask(x, sent.value, dealt_kind), dealt)
    # More partitions than buckets, so that few buckets share a task however many there are.
    parts = asked.unionByName(pairs).repartition(2 * model.buckets, "bucket").groupBy("bucket").applyInArrow(
        lambda group: _answer(group, sent.value, answer_kind), answer)
    return parts.groupBy("block").applyInArrow(lambda group: _total(group, result_kind), result) \
        .select(F.col("id").alias(id_col), "n_tokens", "n_known",
                F.lit(model.unigrams.tokens).cast("long").alias("train_tokens"),
                F.col("base").alias("base_score"), "score")
