"""Memory that hashing the words of texts needs, and keeps."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from regiostat.llm import hashing


def hashed(texts: list[str]) -> tuple[float, float]:
    """Megabytes kept and needed at most."""
    column = pa.array(texts)
    tracemalloc.start()
    try:
        for _, data, offsets in hashing.text_blocks(column):
            hashing.shingle_sets(data, offsets, 5)
        return tuple(x / 1e6 for x in tracemalloc.get_traced_memory())
    finally:
        tracemalloc.stop()


def test_memory_is_bounded_however_many_texts_there_are(monkeypatch):
    monkeypatch.setattr(hashing, "_powers", {k: np.ones(1, np.uint64) for k in ("up", "down")})
    kept, most = hashed([" ".join(f"w{i * j % 9973}" for j in range(300)) for i in range(3000)])
    assert kept < 10 and most < 30
    kept, _ = hashed(["one long text " * 200_000])
    assert kept < 10
