"""Scoring the quality of documents by a small convolutional network over their bytes.

A text is read as overlapping chunks that cover all its UTF-8 bytes.  Filters
over eight neighbouring bytes slide along a chunk; of each filter the largest
response counts.  The mean of these over a document's chunks is weighed into one
probability, so a passage of junk lowers a long document by its share.

The network is written in numpy.  It is trained on the driver from a bounded
sample of labelled documents, and applied inside the tasks that read the
documents.  Scores depend on nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1024
STEP = 896
WIDTH = 8
STRIDE = 2
_FILTERS = 16
_EMBEDDING = 6
#: Labelled documents, and chunks of each (evenly spaced), that training sees at most.
SAMPLE_DOCS = 4000
SAMPLE_CHUNKS = 4


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def chunks(text: str | None) -> np.ndarray:
    """The bytes of a text as rows of overlapping chunks; the last is filled up with zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    count = 1 + max(0, -(-(len(data) - CHUNK) // STEP))
    filled = np.zeros(STEP * (count - 1) + CHUNK, np.uint8)
    filled[:len(data)] = data
    return np.lib.stride_tricks.as_strided(filled, (count, CHUNK), (STEP, 1))


def _windows(parts: np.ndarray, embedding: np.ndarray) -> np.ndarray:
    """What the filters see: chunk, position, embedded bytes."""
    x = embedding[parts]
    count = (CHUNK - WIDTH) // STRIDE + 1
    return np.lib.stride_tricks.as_strided(
        x, (len(parts), count, WIDTH * _EMBEDDING),
        (x.strides[0], x.strides[1] * STRIDE, x.strides[2]))


def pooled(parts: np.ndarray, net: Network) -> np.ndarray:
    """Largest response of every filter in every chunk."""
    response = _windows(parts, net.embedding) @ net.filters
    return np.maximum(response.max(axis=1) + net.bias, 0)


def probability(texts: list[str | None], net: Network, block: int = 64) -> np.ndarray:
    """Probability of good quality per text."""
    logits = np.empty(len(texts))
    held, owners = [], []

    def flush():
        if held:
            features = pooled(np.concatenate(held), net) @ net.weights
            sums = np.bincount(np.concatenate(owners), weights=features, minlength=len(texts))
            total[:] += sums
            held.clear()
            owners.clear()

    total, counts = np.zeros(len(texts)), np.zeros(len(texts))
    waiting = 0
    for i, text in enumerate(texts):
        parts = chunks(text)
        counts[i] = len(parts)
        for at in range(0, len(parts), block):
            held.append(parts[at:at + block])
            owners.append(np.full(len(held[-1]), i))
            waiting += len(held[-1])
            if waiting >= block:
                flush()
                waiting = 0
    flush()
    logits = total / np.maximum(counts, 1) + net.offset
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(parts: list[np.ndarray], labels: np.ndarray, steps: int = 500, batch: int = 48,
          seed: int = 1) -> Network:
    """Fit the network by Adam to documents given as their chunks, and labels 0 or 1."""
    rng = np.random.default_rng(seed)
    net = [rng.normal(0, 0.5, (256, _EMBEDDING)).astype(np.float32),
           rng.normal(0, (WIDTH * _EMBEDDING) ** -0.5, (WIDTH * _EMBEDDING, _FILTERS))
           .astype(np.float32), np.zeros(_FILTERS, np.float32),
           rng.normal(0, 0.1, _FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    if not len(labels):
        return Network(*net[:3], np.zeros(_FILTERS, np.float32), 0.0)
    share = np.clip(labels.mean(), 0.01, 0.99)
    net[4][0] = np.log(share / (1 - share))
    first = [np.zeros_like(p) for p in net]
    second = [np.zeros_like(p) for p in net]
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(labels), batch)
        x = np.concatenate([parts[i] for i in picked])
        sizes = np.array([len(parts[i]) for i in picked])
        owner = np.repeat(np.arange(batch), sizes)
        seen = _windows(x, net[0])
        response = seen @ net[1]
        top = response.argmax(axis=1)
        high = np.take_along_axis(response, top[:, None, :], axis=1)[:, 0] + net[2]
        features = np.maximum(high, 0)
        logits = np.bincount(owner, weights=features @ net[3], minlength=batch) / sizes + net[4]
        error = (1 / (1 + np.exp(-logits)) - labels[picked]) / batch
        each = (error / sizes)[owner][:, None].astype(np.float32)
        back = each * net[3] * (high > 0)
        at_top = seen[np.arange(len(x))[:, None], top]
        to_bytes = np.zeros_like(net[0])
        place = top[..., None] * STRIDE + np.arange(WIDTH)
        np.add.at(to_bytes, x[np.arange(len(x))[:, None, None], place],
                  (back[..., None] * net[1].T).reshape(*back.shape, WIDTH, _EMBEDDING))
        slopes = [to_bytes, np.einsum("cfk,cf->kf", at_top, back), back.sum(axis=0),
                  (features * each).sum(axis=0), np.array([error.sum()])]
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(net, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Network(*net[:4], float(net[4][0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> Network:
    """Train on labelled documents, at most :data:`SAMPLE_DOCS` of them, picked by a hash.

    Rows with a null id or label teach nothing.  Without labels every text
    gets the score 0.5.
    """
    picked = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS))

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for i, text, label in zip(frame["id"], frame["text"], frame["label"]):
                parts = chunks(text)
                spaced = np.unique(np.linspace(0, len(parts) - 1, SAMPLE_CHUNKS).astype(int))
                rows.append((i, label, parts[spaced].tobytes()))
            yield pd.DataFrame(rows, columns=["id", "label", "parts"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(picked), "id")
            .mapInPandas(sample, f"id {kind}, label int, parts binary").toPandas())
    # The order in which tasks end must not matter.
    rows = rows.sort_values(["id", "parts"], kind="stable")
    return train([np.frombuffer(p, np.uint8).reshape(-1, CHUNK) for p in rows["parts"]],
                 rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text",
                  output: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality as column ``output``.

    Null and empty texts are scored as one chunk of zeros.  Repeated rows get
    equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(probability(texts.tolist(), sent.value))

    return docs.withColumn(output, score(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
