"""The Merkle manifest against a plain recursive build over the same records."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from regiostat.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*fields) -> str:
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def reduce(nodes: list[str], proofs: list[list[str]], members: list[list[int]]) -> str:
    """Root of ``nodes``; appends siblings to the proofs of the records below each node."""
    while len(nodes) > 1:
        up, below = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for k, who in enumerate(members[i:i + 8]):
                for record in who:
                    proofs[record].append("".join(run[:k] + run[k + 1:]))
            up.append(sha("".join(run)))
            below.append([r for who in members[i:i + 8] for r in who])
        nodes, members = up, below
    return nodes[0]


def expected(rows: list[tuple]) -> dict:
    """Per (key, digest): subroot, root and the digest of the proof."""
    leaves = [digest(*r) for r in rows]
    proofs = [[] for _ in rows]
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    subroots, members = [], []
    for g in groups:
        own = sorted((i for i, r in enumerate(rows) if r[1] == g),
                     key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaves[i]))
        subroots.append(reduce([leaves[i] for i in own], proofs, [[i] for i in own]))
        members.append(own)
    root = reduce(subroots, proofs, members)
    below = {i: s for s, own in zip(subroots, members) for i in own}
    return {(rows[i][0], leaves[i]): (below[i], root, sha("".join(proofs[i])))
            for i in range(len(rows))}


def proven(spark, rows):
    df = spark.createDataFrame(rows, "key long, `group` string, text string")
    df = df.withColumn("leaf", merkle.record_digest(*[F.col(c) for c in df.columns]))
    return merkle.manifest(df, "leaf", "group", "key")


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 8}, {"a": 9, None: 1}, {"a": 70, "é": 3, "z": 1, "": 2, None: 12},
    {f"g{i:02}": 1 + i % 3 for i in range(20)}])
def test_proofs_equal_a_recursive_build(spark, sizes):
    rows = [(1000 * g + 7 * i % 1000, name, f"Text {i}" if i % 5 else None)
            for g, (name, n) in enumerate(sizes.items()) for i in range(n)]
    want = expected(rows)
    got = proven(spark, rows).select(
        "key", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof"),
        merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"),
        merkle.fold(F.sha2("leaf", 256), F.col("proof")).alias("other")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], r["proof"]) == want[r["key"], r["leaf"]]
        assert r["folded"] == r["root"] != r["other"]


def test_repeated_and_null_keys_and_clashing_columns(spark):
    rows = [(None, "a", "x"), (None, "a", "y"), (3, "a", "same"), (3, "a", "same"), (3, None, "")]
    df = spark.createDataFrame(rows, "key long, `group` string, text string")
    df = df.withColumns({"leaf": merkle.record_digest(F.col("key"), F.col("group"), F.col("text")),
                         "size": F.lit(1), "rank": F.lit("r"), "tree": F.lit(2), "Root": F.lit(0)})
    got = merkle.manifest(df, "leaf", "group", "key")
    assert got.columns == ["key", "group", "text", "leaf", "size", "rank", "tree", "subroot",
                           "root", "proof"]
    want = expected(rows)
    for r in got.withColumn("p", merkle.proof_digest(F.col("proof"))).collect():
        assert (r["subroot"], r["root"], r["p"]) == want[r["key"], r["leaf"]]


def test_empty_table(spark):
    df = spark.createDataFrame([], "key long, `group` string, leaf string")
    assert merkle.manifest(df, "leaf", "group", "key").count() == 0
