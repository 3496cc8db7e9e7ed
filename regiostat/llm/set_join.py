"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when the shingle sets ``A`` and ``B`` satisfy
``100 * |A & B| >= percent * |A | B|``.  No link between different texts is
lost, and none is invented.

How candidates are found (universe partition and pigeonhole):

* Sets are grouped in size bands.  Within a band two linked sets differ in at
  most ``H`` elements.  A hash deals the universe of shingles into segments.
* An exact segment spends one difference, a fuzzy one two: it also matches
  when one side has a single extra element, for which its one-deletion
  neighbourhood is indexed.  With ``H + 1`` shares in all, linked sets match
  in at least one segment.  ``E`` spare segments raise that to ``E + 1`` exact
  ones if no fuzzy one matches, so every set leaves its ``E`` smallest exact
  segments out of the index: of the segments that match, the largest is among
  the ``E`` smallest of neither set.  Size is the number of elements that aren't
  common among all texts.  So what is indexed is a subset of segments that a
  passage which many texts share doesn't fill.
* :func:`allocate` picks the number of fuzzy and spare segments per band from
  the number of sets there, weighing index entries against chance matches.

Every text is tokenised inside the tasks that read it.  Entries ``(signature,
set)`` are shuffled and sorted once.  A bucket of ``n`` sets gives ``n - 1``
pairs with its first set, not all pairs; each set is compared with its nearest
first set.  Only buckets whose sets then still lie in different components are
searched further: a 512-bit parity sketch bounds the difference of each such
pair from below, and every pair it can't rule out is compared in full.
Buckets over :data:`BUCKET_SETS` are searched by pairs of blocks in separate
tasks.

Sets are named by a 64-bit hash of their content, shingles by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.hashing import mix, shingle_sets, text_blocks
from regiostat.llm.lookup import rows_with_keys
from regiostat.operators.graph import component_links
from regiostat.session import materialize

#: Sizes in a band lie within this factor of each other.
BAND_RATIO = 1.45
#: Sets of one bucket that a task compares with each other at most (twice).
BUCKET_SETS = 4096
#: An element is common if as many texts have it, and one text in :data:`COMMON_SHARE`.  This
#: decides what is left out of the index, never what is found.
COMMON_TEXTS, COMMON_SHARE = 10, 1000
#: Counters that a task sends on at once, and that it has at most.
_PART, _COUNTERS = 1 << 16, 1 << 23
_SKETCH_BITS = 512
_SHARERS, _SHARED = 20, 0.05
#: Bytes of sets in a block when pairs are compared; a task holds two blocks.
BLOCK_BYTES = 32_000_000
#: Few sets are dealt into as many blocks, so that several tasks share their pairs.
LEAST_BLOCKS = 4


class Band(NamedTuple):
    """How the sets of one size band are cut: sizes ``low`` to ``high``, both included."""

    low: int
    high: int
    exact: int
    fuzzy: int
    spare: int


def most_differences(percent: int, total_size: int) -> int:
    """Elements in which two linked sets of ``total_size`` elements together may differ."""
    return (100 - percent) * total_size // (100 + percent)


def band_edges(percent: int, largest: int) -> list[int]:
    """Smallest size of each band, up to the one that holds ``largest``, and the next."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, math.ceil(edges[-1] * max(BAND_RATIO, 100 / percent))))
    return edges + [math.ceil(edges[-1] * max(BAND_RATIO, 100 / percent)) + 1]


def _sizes(mean: float) -> np.ndarray:
    """Chance of each number of elements in a segment that holds ``mean`` on average."""
    k = np.arange(int(mean + 10 * math.sqrt(mean + 1)) + 2)
    return np.exp(k * math.log(mean) - mean - np.array([math.lgamma(x + 1) for x in k]))


def allocate(percent: int, low: int, high: int, sets: int) -> Band:
    """The cheapest cut of a band of ``sets`` sets.

    The cost of a set is its index entries plus the sets it is expected to meet
    without being linked: one in :data:`_SHARERS` has :data:`_SHARED` of its
    elements, and meets it where a segment holds nothing else.
    """
    needed = most_differences(percent, 2 * high) + 1
    size = (low + high) / 2

    def cost(fuzzy: int, spare: int) -> float:
        exact = needed - 2 * fuzzy + spare
        share = size / (needed + spare)
        chance = _sizes(share)
        left = np.maximum(np.cumsum(chance) - spare / max(exact, 1), 0)  # of the segments up to each size
        kept = np.diff(left, prepend=0)
        meets = exact * (kept * _SHARED ** np.arange(len(kept))).sum()
        if fuzzy:
            chance = _sizes(2 * share)
            k = np.arange(len(chance))
            meets += fuzzy * (chance * (k + 1) * _SHARED ** np.maximum(k - 1, 0)).sum()
        return exact - spare + fuzzy * (2 * share + 1) + sets / _SHARERS * meets

    spares = {*range(9), *(needed * k // 20 for k in range(1, 41))}
    fuzzy, spare = min(((f, e) for f in {0, needed // 4, needed // 2} for e in sorted(spares)),
                       key=lambda x: cost(*x))
    return Band(low, high, needed - 2 * fuzzy + spare, fuzzy, spare)


def signatures(sets: np.ndarray, at: np.ndarray, which: np.ndarray, number: int, band: Band,
               common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of the sets ``which`` in one band: signatures and the sets they are of.

    ``common`` tells of each element of ``sets`` whether many texts have it.
    """
    sizes = np.diff(at)[which]
    owner = np.repeat(np.arange(len(which)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.repeat(at[:-1][which], sizes) + within
    tokens = sets[place]
    segments = band.exact + band.fuzzy
    share = (mix(tokens, seed=100 + number) % np.uint64(band.exact + 2 * band.fuzzy)).astype(np.int64)
    segment = np.where(share < band.exact, share, band.exact + (share - band.exact) // 2)
    cell = owner * segments + segment
    value = mix(tokens, seed=11)
    cells = len(which) * segments
    parts = [np.bincount(cell, weights=(half).astype(np.float64), minlength=cells).astype(np.uint64)
             for half in (value >> np.uint64(32), value & np.uint64(0xFFFFFFFF))]
    total = (parts[0] << np.uint64(32)) + parts[1]
    kept = np.ones((len(which), segments), bool)
    if band.spare:
        held = np.bincount(cell[~common[place]], minlength=cells).reshape(len(which), segments)[:, :band.exact]
        smallest = np.argsort(np.minimum(held, 32767).astype(np.int16), axis=1, kind="stable")
        np.put_along_axis(kept, smallest[:, :band.spare], False, axis=1)
    kept = np.flatnonzero(kept.ravel())
    extra = np.flatnonzero(segment >= band.exact)
    cells_of = np.concatenate([kept, cell[extra]])
    content = np.concatenate([total[kept], total[cell[extra]] - value[extra]])
    segment = (cells_of % segments + 1_000_003 * number).astype(np.uint64)
    return mix(content + mix(segment, seed=13), seed=17), which[cells_of // segments]


def _sketch(tokens: np.ndarray) -> np.ndarray:
    bits = (mix(tokens, seed=19) % np.uint64(_SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=_SKETCH_BITS) & 1).view(np.int64)


def _named_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple]:
    """Blocks of a batch: first row, shingles, offsets, and each set's name (0 if empty)."""
    for first, data, offsets in text_blocks(batch.column("text")):
        sets, at = shingle_sets(data, offsets, words)
        names = np.array([int.from_bytes(hashlib.blake2b(sets[a:b], digest_size=8).digest(),
                                         "little", signed=True) if b > a else 0
                          for a, b in zip(at[:-1], at[1:])], np.int64)
        yield first, sets, at, names


def _profiles(texts: DataFrame, words: int) -> DataFrame:
    """Per document: id, text hash, name of its set (null when empty), size and sketch."""

    def read(batches):
        for batch in batches:
            for first, sets, at, names in _named_sets(batch, words):
                rows = batch.slice(first, len(names))
                sketches = np.concatenate([_sketch(sets[a:b]) for a, b in zip(at[:-1], at[1:])])
                lists = pa.ListArray.from_arrays(
                    np.arange(len(names) + 1, dtype=np.int32) * (_SKETCH_BITS // 64), sketches)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("text_key"),
                     pa.array(names, mask=np.diff(at) == 0), pa.array(np.diff(at)), lists],
                    ["id", "text_key", "name", "size", "sketch"])

    return texts.mapInArrow(read, f"id {texts.schema['id'].dataType.simpleString()}, "
                                  "text_key long, name long, size long, sketch array<long>")


def _counter(elements: np.ndarray, counters: int) -> np.ndarray:
    """The counter of each element."""
    return (mix(elements, seed=29) % np.uint64(counters)).astype(np.int64)


def _common_elements(texts: DataFrame, words: int, number: int, elements: int) -> np.ndarray:
    """For each counter, whether its shingles are common among all texts.

    ``number`` texts have ``elements`` shingles in all.  Shingles share
    counters; there are so many that chance alone fills one to a quarter of what
    makes it common, however many texts there are (more, if they have over 2,000
    words on average).
    """
    wanted = 4 * COMMON_SHARE * elements // max(number, 1)
    counters = min(max(_PART, 1 << wanted.bit_length()), _COUNTERS)

    def count(batches):
        seen: set[int] = set()
        counts = np.zeros(counters, np.int32)
        for batch in batches:
            for _, sets, at, names in _named_sets(batch, words):
                fresh = np.zeros(len(names), bool)
                for i, name in enumerate(names.tolist()):
                    if name not in seen:
                        seen.add(name)
                        fresh[i] = True
                np.add.at(counts, _counter(sets[np.repeat(fresh, np.diff(at))], counters), 1)
        for part, own in enumerate(counts.reshape(-1, _PART)):
            filled = np.flatnonzero(own)
            if len(filled):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([filled.astype(np.uint16).tobytes()]),
                     pa.array([own[filled].tobytes()])], ["part", "filled", "counts"])

    def add(batches):
        rows = (row for batch in batches for row in zip(
            batch.column("part").to_pylist(), batch.column("filled"), batch.column("counts")))
        for part, same in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(_PART, np.int64)
            for _, filled, counts in same:
                total[np.frombuffer(filled.as_py(), np.uint16)] += np.frombuffer(counts.as_py(), np.int32)
            common = np.flatnonzero(total >= max(COMMON_TEXTS, number / COMMON_SHARE))
            yield pa.RecordBatch.from_arrays([pa.array(common + part * _PART)], ["counter"])

    found = (texts.select("text").mapInArrow(count, "part long, filled binary, counts binary")
             .repartition("part").sortWithinPartitions("part")
             .mapInArrow(add, "counter long").toArrow())
    common = np.zeros(counters, bool)
    common[found.column("counter").to_numpy()] = True
    return common


def _index(texts: DataFrame, words: int, percent: int, edges: list[int], bands: dict[int, Band],
           common: np.ndarray) -> DataFrame:
    """Index entries ``(signature, name)``; copies read by one task are entered once."""
    counters, packed = len(common), np.packbits(common)

    def read(batches):
        seen: set[int] = set()
        common = np.unpackbits(packed).view(bool)
        for batch in batches:
            for _, sets, at, names in _named_sets(batch, words):
                sizes = np.diff(at)
                fresh = []
                for i, name in enumerate(names.tolist()):
                    if sizes[i] and name not in seen:
                        seen.add(name)
                        fresh.append(i)
                fresh = np.array(fresh, np.int64)
                own = np.searchsorted(edges, sizes[fresh], side="right") - 1
                many = common[_counter(sets, counters)]
                # The larger partner of a set may lie in the next band.
                partner = np.searchsorted(edges, 100 * sizes[fresh] // percent, side="right") - 1
                for number in np.union1d(own, partner):
                    which = fresh[(own == number) | (partner == number)]
                    if int(number) in bands:
                        signature, owner = signatures(sets, at, which, int(number),
                                                      bands[int(number)], many)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(signature.view(np.int64)), pa.array(names[owner])],
                            ["signature", "name"])

    return texts.select("text").mapInArrow(read, "signature long, name long")


def _buckets(index: DataFrame) -> DataFrame:
    """Each bucket's sets but the first, with that first one; single sets give nothing."""

    def read(batches):
        signature, first, name = None, None, None
        for batch in batches:
            s, n = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            if not len(s):
                continue
            start = np.ones(len(s), dtype=bool)
            start[1:] = s[1:] != s[:-1]
            start[0] = signature is None or s[0] != signature
            at = np.maximum.accumulate(np.where(start, np.arange(len(s)), -1))
            head = np.where(at >= 0, n[np.maximum(at, 0)], 0 if first is None else first)
            new = np.ones(len(s), dtype=bool)
            new[1:] = n[1:] != n[:-1]
            new[0] = n[0] != name
            pair = ~start & new
            signature, first, name = s[-1], head[-1], n[-1]
            yield pa.RecordBatch.from_arrays([pa.array(x[pair]) for x in (s, head, n)],
                                             ["signature", "first", "name"])

    return (index.repartition("signature").sortWithinPartitions("signature", "name")
            .mapInArrow(read, "signature long, first long, name long"))


def _differences(a: str, b: str):
    """Fewest elements in which two sets can differ, by their sketches."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda x, y: x + y)


def _allowed(percent: int, a: str, b: str):
    return F.floor((100 - percent) * (F.col(a) + F.col(b)) / F.lit(100 + percent))


def _wide_sketch(elements: np.ndarray) -> np.ndarray:
    """Parities of the elements in about as many cells as there are elements."""
    cells = 1 << max(6, (len(elements) - 1).bit_length())
    places = mix(elements, seed=23) % np.uint64(cells)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=cells) & 1,
                       bitorder="little")


def _sketches_allow(percent: int, a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> bool:
    """Whether two sets, given as size and wide sketch, may be linked."""
    (m, x), (n, y) = sorted((a, b), key=lambda v: len(v[1]))
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return np.bitwise_count(x ^ y).sum() <= most_differences(percent, m + n)


def _linked(percent: int, a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> bool:
    """Whether two sets, given as size and sorted elements, are linked."""
    (m, x), (n, y) = a, b
    x, y = x.view(np.uint64), y.view(np.uint64)
    common = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), n - 1)] == x)
    return 100 * common >= percent * (m + n - common)


def _passing(pairs: DataFrame, sets: DataFrame, content: str, percent: int, test) -> DataFrame:
    """Pairs whose two sets pass ``test`` by their column ``content``.

    The sets are dealt into blocks of about :data:`BLOCK_BYTES`.  A task gets
    the pairs between two blocks, and once each the sets that occur in them.
    """
    blocks = LEAST_BLOCKS + (sets.agg(F.sum(F.length(content))).first()[0] or 0) // BLOCK_BYTES
    one, other = (F.pmod(F.xxhash64(c), F.lit(blocks)) for c in ("a", "b"))
    pairs = pairs.select((F.least(one, other) * blocks + F.greatest(one, other)).alias("cell"),
                         "a", "b")
    needed = (pairs.select("cell", F.col("a").alias("name"))
              .union(pairs.select("cell", "b")).distinct()
              .join(sets.select("name", "size", F.col(content).alias("content")), "name")
              .select("cell", F.col("name").alias("a"), "size", "content"))

    def read(batches):
        cell, held = None, {}
        for batch in batches:
            content, found = batch.column("content"), []
            for i, (at, a, b, size) in enumerate(zip(*(batch.column(c).to_pylist()
                                                       for c in ("cell", "a", "b", "size")))):
                if at != cell:
                    cell, held = at, {}
                if b is None:
                    held[a] = size, np.frombuffer(content[i].as_py(), np.uint8)
                elif test(percent, held[a], held[b]):
                    found.append((a, b))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)],
                                                 ["a", "b"])

    # The sets of a cell come before its pairs.
    return (needed.unionByName(pairs, allowMissingColumns=True).repartition("cell")
            .sortWithinPartitions("cell", F.col("b").asc_nulls_first())
            .mapInArrow(read, "a long, b long"))


def _links(pairs: DataFrame, profiles: DataFrame, texts: DataFrame, words: int, percent: int
           ) -> DataFrame:
    """Of the pairs ``(a, b)`` of set names, those that are linked.

    Sketches as wide as the sets, which suit long texts too, rule most others
    out; what they leave is compared in full.
    """
    pairs = materialize(pairs, "set-pairs")
    wanted = pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct()
    keys = (profiles.select("name", "text_key").join(wanted, "name")
            .groupBy("name").agg(F.min("text_key").alias("text_key")).select("text_key"))

    def read(batches):
        for batch in batches:
            for _, sets, at, names in _named_sets(batch, words):
                each = [sets[a:b] for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(np.diff(at)),
                     pa.array([_wide_sketch(x).tobytes() for x in each], pa.binary()),
                     pa.array([x.tobytes() for x in each], pa.binary())],
                    ["name", "size", "sketch", "elements"])

    sets = materialize(
        rows_with_keys(texts.select("text_key", "text"), keys, "text_key").select("text")
        .mapInArrow(read, "name long, size long, sketch binary, elements binary")
        .dropDuplicates(["name"]), "sets")
    possible = materialize(_passing(pairs, sets, "sketch", percent, _sketches_allow),
                           "possible-links")
    return _passing(possible, sets, "elements", percent, _linked).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))


def _first_pairs(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each set with the nearest of the first sets of its buckets."""
    gap = _differences("first_sketch", "sketch")
    return (buckets.select("first", "name").distinct()
            .join(sets, "name")
            .join(sets.select(F.col("name").alias("first"), F.col("size").alias("first_size"),
                              F.col("sketch").alias("first_sketch")), "first")
            .withColumn("gap", gap).where(F.col("gap") <= _allowed(percent, "size", "first_size"))
            .groupBy("name").agg(F.min(F.struct("gap", "first")).alias("nearest"))
            .select(F.col("nearest.first").alias("a"), F.col("name").alias("b")))


def _open_pairs(buckets: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket but different components that their sketches can't rule out."""
    members = (buckets.select("signature", "name")
               .union(buckets.select("signature", "first").distinct())
               .join(links.select(F.col("src").alias("name"), F.col("dst").alias("low")),
                     "name", "left")
               .select("signature", "name", F.coalesce("low", "name").alias("component")))
    members = materialize(members, "bucket-members")
    mixed = (members.groupBy("signature")
             .agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                  F.max("component").alias("high"))
             .where("low < high")
             .select("signature", F.ceil(F.col("n") / BUCKET_SETS).alias("blocks")))
    block = F.pmod(F.xxhash64("name"), "blocks")
    dealt = (members.join(mixed, "signature").join(sets, "name").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.when(F.col("blocks") == 1, F.col("signature"))
                     .otherwise(F.xxhash64("signature", F.least("block", "other"),
                                           F.greatest("block", "other"))).alias("bucket"),
                     "name", "component", "size", "sketch"))

    def compare(bucket, name, component, size, sketch):
        for step in range(1, len(bucket)):
            same = np.flatnonzero(bucket[step:] == bucket[:-step])
            if not len(same):
                return
            i = same[component[same] != component[same + step]]
            allowed = (100 - percent) * (size[i] + size[i + step]) // (100 + percent)
            i = i[np.abs(size[i] - size[i + step]) <= allowed]
            allowed = (100 - percent) * (size[i] + size[i + step]) // (100 + percent)
            gap = np.bitwise_count((sketch[i] ^ sketch[i + step]).view(np.uint64)).sum(axis=1)
            i = i[gap <= allowed]
            if len(i):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(f(name[i], name[i + step])) for f in (np.minimum, np.maximum)],
                    ["a", "b"])

    def read(batches):
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(4)]
                rows.append(batch.column(4).flatten().to_numpy(zero_copy_only=False)
                            .reshape(-1, _SKETCH_BITS // 64))
                rest = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows)]
            if rest is None or not len(rest[0]):
                continue
            # The last bucket may go on in the next batch.
            end = len(rest[0]) if batch is None else int(np.argmax(rest[0] == rest[0][-1]))
            yield from compare(*(x[:end] for x in rest))
            rest = [x[end:] for x in rest]

    return (dealt.repartition("bucket").sortWithinPartitions("bucket", "name")
            .mapInArrow(read, "a long, b long").distinct())


def _members(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per row of ``docs``: id, text_key, size and group (null for an empty set)."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                        text.alias("text"))
    profiles = materialize(_profiles(texts, words), "set-profiles")
    sets = profiles.where("size > 0").select("name", "size", "sketch")
    edges = band_edges(percent, profiles.agg(F.max("size")).first()[0] or 1)
    # One row per band: their number is the logarithm of the longest text.
    number = sum((F.col("size") >= e).cast("int") for e in edges) - 1
    counts = sets.groupBy(number.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("elements")).collect()
    bands = {r["band"]: allocate(percent, edges[r["band"]], edges[r["band"] + 1] - 1, r["n"])
             for r in counts}
    common = _common_elements(texts, words, sum(r["n"] for r in counts),
                              sum(r["elements"] for r in counts))
    buckets = materialize(_buckets(_index(texts, words, percent, edges, bands, common)),
                          "set-buckets")
    sets = materialize(sets.dropDuplicates(["name"]), "sets")
    links = materialize(_links(_first_pairs(buckets, sets, percent), profiles, texts, words,
                               percent), "set-links")
    more = _links(_open_pairs(buckets, sets, component_links(links), percent), profiles, texts,
                  words, percent)
    groups = component_links(links.union(more)).select(F.col("src").alias("name"),
                                                       F.col("dst").alias("low"))
    return profiles.join(groups, "name", "left") \
        .select("id", "text_key", "size", F.coalesce("low", "name").alias("group"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose ``words``-word shingle sets are linked, directly or in a chain.

    Returns one row per row of ``docs``: its id, ``n_shingles`` (size of its
    set) and ``component_id`` (smallest id of its group).  Equal sets are
    always linked.  A null, empty or blank text has an empty set and is a
    group of its own.  Null ids are ignored when the smallest id is sought; a
    group without any id has a null ``component_id``.  An empty table gives an
    empty result.
    """
    members = _members(docs, words, percent, id_col, text_col)
    least = (members.where("group is not null").groupBy("group")
             .agg(F.min("id").alias("least")))
    return (members.join(least, "group", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("least"))
                    .alias("component_id")))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest id stays.

    Among several rows with that id, or in a group without ids, the smallest
    text hash decides; of rows equal in id and text one stays.  Texts without
    words are nobody's duplicates and all stay.
    """
    row = "__row_key"
    members = materialize(
        _members(docs, words, percent, id_col, text_col).where("group is not null")
        .withColumn(row, F.xxhash64("id", "text_key")), "set-members")
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_key", row))[row]
    best = members.groupBy("group").agg(first.alias("best"))
    others = members.join(best, "group").where(F.col(row) != F.col("best"))
    repeated = members.groupBy(row).count().where("count > 1")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    left = rows_with_keys(docs.withColumn(row, F.xxhash64(id_col, F.xxhash64(text))),
                          others.select(row), row, kept=False)
    once = rows_with_keys(left, repeated.select(row), row, kept=False)
    again = rows_with_keys(left, repeated.select(row), row).dropDuplicates([row])
    return once.unionByName(again).select(*[F.col(f"`{c}`") for c in docs.columns])
