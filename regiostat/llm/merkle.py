"""Merkle manifest of a dataset: one digest that covers every record, and a proof per record.

Records are hashed, the hashes of a group (a language, say) stand in key order,
and every :data:`FANOUT` neighbours, a *run*, are hashed together until one
subroot is left.  The groups' subroots are reduced to the root in the same way.
A record's proof is the rest of each run on its way up, so that whoever holds
the record and its proof can recompute the root without the dataset.

Proofs are found by pointer jumping.  Each run starts with its own hashes as
its segment and a pointer to the run above.  A self-join appends the segment
that the pointer leads to and takes over that run's pointer, which doubles the
distance covered: after ``log2(height)`` joins every segment ends at the root.
The records of a run share its segment, so the joins move an eighth of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.operators.keys import surrogate_key
from regiostat.session import materialize

FANOUT = 8
#: Runs sent to every executor at most (about 0.5 KB each and level); more are shuffled.
BROADCAST_RUNS = 10_000
_HEX = 64
#: Tree number of the runs above the groups' subroots.
_TOP = -1


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record's fields as lower-case hex text.

    A field counts as its UTF-8 length, a colon and its text, a null as ``-``,
    so that no two different records give the same bytes.
    """
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(
        F.concat(run["before"], digest, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the record to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])),
                               ""), 256)


def _above(trees: int) -> tuple[Column, Column]:
    """The run that a node belongs to (null for the root) and its place there.

    Nodes have ``tree``, ``level``, ``at`` (place in the level), ``size`` (of
    the level) and ``rank`` (place of their tree's subroot among all).
    """
    def run(tree, level, at):
        return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"),
                        F.floor(at / FANOUT).alias("at"))

    alone = F.col("size") == 1
    top = F.col("tree") == _TOP
    return (F.when(~alone, run(F.col("tree"), F.col("level") + 1, F.col("at")))
            .when(~top & F.lit(trees > 1), run(F.lit(_TOP), F.lit(0), F.col("rank"))),
            F.when(alone, F.col("rank")).otherwise(F.col("at")) % FANOUT)


def _levels(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """The runs of all levels above ``nodes``, with their ``hashes``; and each tree's last node."""
    runs, tops, level = None, nodes.where("size = 1"), 0
    while runs is None or largest > 1:
        members = F.array_sort(F.collect_list(F.struct("at", "digest")))
        made = materialize(
            nodes.where("size > 1")
            .groupBy("tree", "rank", "size", F.floor(F.col("at") / FANOUT).alias("run"))
            .agg(F.array_join(F.transform(members, lambda x: x["digest"]), "").alias("hashes"))
            .select("tree", "rank", F.lit(level).alias("level"), F.col("run").alias("at"),
                    F.ceil(F.col("size") / FANOUT).alias("size"),
                    F.sha2("hashes", 256).alias("digest"), "hashes"), "merkle-runs")
        runs = made if runs is None else runs.union(made)
        nodes = made.drop("hashes")
        tops = tops.union(nodes.where("size = 1"))
        level, largest = level + 1, -(-largest // FANOUT)
    return runs, tops


def _paths(runs: DataFrame) -> DataFrame:
    """Segments from each run to the root, by pointer jumping: ``run``, ``up`` (null), ``path``."""
    distance = 1
    while True:
        targets = runs.where("up is not null").select("up").distinct()
        number = targets.count()
        if not number:
            return runs
        ahead = (runs.select(F.col("run").alias("up"), F.col("up").alias("next"),
                             F.col("path").alias("rest")).join(targets, "up", "left_semi"))
        if number * distance <= BROADCAST_RUNS:
            ahead = F.broadcast(ahead)
        path = F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest"))
        runs = materialize(runs.join(ahead, "up", "left")
                           .select("run", F.col("next").alias("up"), path.alias("path")),
                           "merkle-paths")
        distance *= 2


def manifest(records: DataFrame, digest_col: str, group_col: str, key_col: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to records that have a digest.

    ``proof`` is an array, from the record up to the root, of the hashes
    ``before`` and ``after`` it in its run, each concatenated.  It is empty if
    the table has one record, whose digest is then the root.

    Groups stand in order of their names (UTF-8 bytes), records in order of
    their key, nulls first; records with equal keys stand in order of their
    digests.  A null group is a group.  The other columns of ``records`` are
    kept, whatever their names; columns named like the three new ones are
    replaced.  An empty table gives an empty result.
    """
    kept = [c for c in records.columns if c.lower() not in ("subroot", "root", "proof")]
    staged = materialize(records.select(
        F.col(group_col).cast("string").alias("group"), F.col(key_col).alias("key"),
        F.col(digest_col).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("own")),
        "merkle-records")
    numbered = surrogate_key(staged, "number", ["group", "key", "digest"], key_type="long")
    # A tree is named by its first record's number, so trees stand in order of their groups.
    groups = numbered.groupBy("group").agg(F.min("number").alias("tree"),
                                           F.count(F.lit(1)).alias("size"))
    groups = materialize(surrogate_key(groups, "rank", ["tree"], key_type="long"), "merkle-groups")
    largest, trees = groups.agg(F.max("size"), F.count(F.lit(1))).first()
    nodes = (numbered.join(groups.withColumnRenamed("group", "of"),
                           F.col("group").eqNullSafe(F.col("of")))
             .select("tree", (F.col("rank") - 1).alias("rank"), F.lit(-1).alias("level"),
                     (F.col("number") - F.col("tree")).alias("at"), "size", "digest", "own"))
    nodes = materialize(nodes, "merkle-leaves")
    runs, subroots = _levels(nodes.drop("own"), largest or 0)
    top = subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(0).cast("long").alias("rank"),
                          F.lit(-1).alias("level"), F.col("rank").alias("at"),
                          F.lit(trees).cast("long").alias("size"), "digest")
    top_runs, roots = _levels(top, trees)
    root = (roots.select("digest").first() or [None])[0]
    up, place = _above(trees)
    segment = F.struct("hashes", place.alias("place"), (F.col("tree") == _TOP).alias("top"))
    start = runs.union(top_runs).select(
        F.struct("tree", "level", "at").alias("run"), up.alias("up"), F.array(segment).alias("path"))
    paths = _paths(start).select("run", "path")
    found = nodes.withColumns({"run": up, "own_place": place}).join(paths, "run", "left")
    path = F.coalesce("path", F.array().cast(paths.schema["path"].dataType))
    places = F.concat(F.array("own_place"), F.transform(path, lambda x: x["place"]))
    proof = F.transform(path, lambda x, i: F.struct(
        F.substring(x["hashes"], F.lit(1), (places[i] * _HEX).cast("int")).alias("before"),
        F.substring(x["hashes"], (places[i] * _HEX + _HEX + 1).cast("int"), F.length(x["hashes"]))
        .alias("after"), F.substring(x["hashes"], (places[i] * _HEX + 1).cast("int"), F.lit(_HEX))
        .alias("self"), x["top"].alias("top")))
    found = found.withColumn("steps", proof)
    subroot = F.filter("steps", lambda x: x["top"])
    return found.select(
        *[F.col(f"own.`{c}`") for c in kept],
        F.coalesce(F.get(subroot, F.lit(0))["self"], F.lit(root)).alias("subroot"),
        F.lit(root).cast("string").alias("root"),
        F.transform("steps", lambda x: F.struct(x["before"], x["after"])).alias("proof"))
