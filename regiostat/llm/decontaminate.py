"""Finding benchmark items in documents, also with a few edits.

An item of ``n`` characters may be found with up to ``k = n * error_rate`` edits
(insertions, deletions, substitutions).  It is cut into ``k + 1`` pieces.  Edits
can touch only ``k`` of them, so at least one piece stands unchanged in every such
occurrence.  One pass of an Aho-Corasick automaton over a text finds all piece
hits; around each, the item is aligned by Myers' bit-parallel edit distance,
whose columns are Python integers and so may have any length.

An item too short to allow for edits has to stand in the text word for word.

Documents never move: the items are sent to them, in blocks of bounded size, so
a benchmark of any size needs bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import materialize

#: Characters of benchmark text sent to the tasks at once (one longer item goes alone).
BLOCK_CHARS = 4_000_000
#: An item of one or two words needs as many characters.
LEAST_CHARS = 20


def normalise(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces that cover the item, with their starts."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between the item and any substring of the text, and the first end of one."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, score, best, end = full, 0, len(item), len(item), 0
    for j, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | (full & ~(diagonal | right_up))
        down = right_up & diagonal
        if score < best:
            best, end = score, j
    return best, end


def _apart(text: str, at: int) -> bool:
    """Whether no word goes on across a place in the text."""
    return not 0 < at < len(text) or not (text[at - 1].isalnum() and text[at].isalnum())


class Finder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple], error_rate: float, min_chars: int):
        self.items = [(key, text, int(len(text) * error_rate) if len(text) >= min_chars else 0)
                      for key, text in items]
        self.whole_words = [len(text) < min_chars for _, text in items]
        self.automaton = ahocorasick.Automaton()
        at: dict[str, list] = {}
        for number, (_, text, edits) in enumerate(self.items):
            for start, piece in pieces(text, edits):
                at.setdefault(piece, []).append((number, start))
        for piece, owners in at.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple]:
        """Item key, edits and end of the best occurrence, for each item found."""
        best: dict[int, tuple[int, int]] = {}
        searched: set[tuple[int, int, int]] = set()
        for last, (length, owners) in self.automaton.iter(text) if len(self.automaton) else ():
            for number, start in owners:
                _, item, edits = self.items[number]
                if self.whole_words[number]:
                    if _apart(text, last + 1 - length) and _apart(text, last + 1):
                        best.setdefault(number, (0, last + 1))
                    continue
                low = max(0, last + 1 - length - start - edits)
                high = last + 1 - length - start + len(item) + edits
                if (number, low, high) in searched or best.get(number, (1,))[0] == 0:
                    continue
                searched.add((number, low, high))
                found, end = best_match(item, text[low:high])
                if found <= edits and (number not in best or found < best[number][0]):
                    best[number] = found, low + end
        for number, (found, end) in best.items():
            yield self.items[number][0], found, end


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The items, in blocks of at most :data:`BLOCK_CHARS` characters or one item."""
    sized = benchmark.withColumn("chars", F.length("text"))
    total = sized.agg(F.sum("chars")).first()[0] or 0
    cell = F.pmod(F.xxhash64("key", "text"), F.lit(1 + 8 * total // BLOCK_CHARS))
    cells = sized.groupBy(cell.alias("cell")).agg(F.sum("chars").alias("chars")) \
        .orderBy("cell").collect()
    group, room = [], BLOCK_CHARS
    for r in [*cells, None]:
        if group and (r is None or r["chars"] > room):
            yield [(x["key"], x["text"]) for x in
                   benchmark.where(cell.isin(group)).toLocalIterator()]
            group, room = [], BLOCK_CHARS
        if r is not None:
            group.append(r["cell"])
            room -= r["chars"]


def contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05,
                 min_chars: int = 50, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id") -> DataFrame:
    """Benchmark items that occur in documents with at most ``error_rate`` edits per character.

    Case and white space don't count.  Returns one row per row of ``docs`` and
    item found in it: the document's id, the item's id, ``edits`` and ``end``
    (of the occurrence, in the normalised text), ``text_key`` (xxhash64 of the
    text).  Clean documents give no row.  Items under ``min_chars`` characters
    are sought without edits and as whole words.  Those of one or two words and
    under :data:`LEAST_CHARS` characters (null and empty ones among them) could
    stand in any text and are not sought; null texts contain nothing.  Repeated items and repeated documents are reported
    each time they occur.
    """
    items = materialize(benchmark.select(F.col(item_col).alias("key"), F.trim(F.regexp_replace(
        F.lower(text_col), r"\s+", " ")).alias("text"))
        .where((F.length("text") >= LEAST_CHARS) | (F.size(F.split("text", " ")) > 2)), "benchmark")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                        text.alias("text"))
    kinds = (f"id {texts.schema['id'].dataType.simpleString()}, "
             f"key {items.schema['key'].dataType.simpleString()}, edits int, end int, text_key long")
    found = docs.sparkSession.createDataFrame([], kinds)
    key_type = items.select("key").limit(0).toArrow().schema.field("key").type
    for block in _blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(
            [(key, normalise(item)) for key, item in block])

        def search(batches, sent=sent):
            finder = Finder(sent.value, error_rate, min_chars)
            for batch in batches:
                # One text at a time becomes a Python string, not the whole batch.
                rows = [(i, key, edits, end) for i, text in enumerate(batch.column("text"))
                        for key, edits, end in finder.find(normalise(text.as_py()))]
                if rows:
                    at, keys, edits, ends = zip(*rows)
                    hits = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [hits.column("id"), pa.array(keys, key_type), pa.array(edits, pa.int32()),
                         pa.array(ends, pa.int32()), hits.column("text_key")],
                        ["id", "key", "edits", "end", "text_key"])

        found = found.union(texts.mapInArrow(search, kinds))
    return found.select(F.col("id").alias(id_col), F.col("key").alias(item_col), "edits", "end",
                        "text_key")
