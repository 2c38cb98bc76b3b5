"""A quality classifier from supervised subword embeddings.

Every word, every pair of neighbouring words and every run of three or four bytes is hashed to one of
a fixed number of learned vectors; all pairs of a word with itself share one. A document is the
average of its vectors, and a softmax layer turns that into class probabilities. Vectors and layer are
trained together by stochastic gradient descent on labelled documents.

The layer is linear, so for scoring each vector folds into one number, its pull towards the good
class. The model sent to the tasks has a fixed size, and a text is scored in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens.llm.text import find_words, phrase_hashes, rolling_hashes, row_slices, span_hashes

GRAM_BYTES = (3, 4)


@dataclass(frozen=True)
class Training:
    """How to train; at most `max_docs` labelled documents are used, chosen by a hash of their id."""

    max_docs: int = 3000
    vectors: int = 1 << 16
    dimensions: int = 8
    epochs: int = 5
    rate: float = 1.0
    seed: int = 7


@dataclass(frozen=True)
class Model:
    """The pull of each hashed vector towards label 1, and the pull of an empty text."""

    pull: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray, vectors: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: vector numbers in text order, and the range each text has of them."""
    words = find_words(data, offsets)
    hashes, low, high = span_hashes(data, words.start, words.end), words.first[:-1], words.first[1:]
    yield hashes % np.uint64(vectors), np.stack([low, high])
    pairs = phrase_hashes(hashes, 2)
    pairs[hashes[1:] == hashes[:-1]] = 0
    yield pairs % np.uint64(vectors), np.stack([low, np.maximum(high - 1, low)])
    for width in GRAM_BYTES:
        low = offsets[:-1]
        high = np.maximum(offsets[1:] - width + 1, low)
        yield rolling_hashes(data, width) % np.uint64(vectors), np.stack([low, high])


def _labelled_features(docs: DataFrame, labels: DataFrame, how: Training) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """The distinct vectors of each training document, their weights, and the label."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in row_slices(batch.column("text")):
                kinds = list(_features(data, offsets, how.vectors))
                found = [
                    np.unique(np.concatenate([ids[a[i] : b[i]] for ids, (a, b) in kinds]), return_counts=True)
                    for i in range(end - start)
                ]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(start, end - start),
                    "label": batch.column("label").slice(start, end - start),
                    "ids": pa.array([x.astype(np.int32).tobytes() for x, _ in found], pa.binary()),
                    "counts": pa.array([n.astype(np.int32).tobytes() for _, n in found], pa.binary()),
                })

    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.max_docs)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInArrow(counted, "doc_id long, label int, ids binary, counts binary").collect()
    out = []
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["ids"])):
        counts = np.frombuffer(row["counts"], np.int32).astype(np.float32)
        out.append((np.frombuffer(row["ids"], np.int32), counts / max(counts.sum(), 1), row["label"]))
    return out


def train(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> Model:
    """Fit a model to `labels` (doc_id, label 0 or 1) and the texts of `docs`.

    The sample is bounded by `how.max_docs`, so training takes the same memory and time on any
    corpus. Rows without a label or a text to it are not used; without any, every text scores 0.5.
    """
    sample = _labelled_features(docs, labels, how)
    random = np.random.default_rng(how.seed)
    vectors = random.uniform(-1, 1, (how.vectors, how.dimensions)).astype(np.float32) / how.dimensions
    layer, bias = np.zeros((how.dimensions, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(how.epochs):
        rate = how.rate * (1 - epoch / how.epochs)
        for i in random.permutation(len(sample)):
            ids, weights, label = sample[i]
            mean = np.einsum("i,ij->j", weights, vectors[ids])
            odds = np.exp((logits := mean @ layer + bias) - logits.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * error
            vectors[ids] -= rate * len(ids) ** 0.5 * weights[:, None] * back
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score(text: Column, model: Model) -> Column:
    """The probability of label 1 for a text, from nothing but the text; a null text counts as empty."""

    def scored(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for start, end, data, offsets in row_slices(texts):
            total, n = np.zeros(end - start), np.zeros(end - start)
            for ids, (low, high) in _features(data, offsets, len(model.pull)):
                sums = np.append(0, np.cumsum(model.pull[ids], dtype=np.float64))
                low, high = np.minimum(low, len(ids)), np.minimum(high, len(ids))
                total += sums[high] - sums[low]
                n += high - low
            out.append(1 / (1 + np.exp(-(total / np.maximum(n, 1) + model.bias))))
        return pa.array(np.concatenate(out), pa.float64())

    return F.arrow_udf(scored, "double")(text.cast("binary"))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """`doc_id` and the `score` of every document; other columns are ignored."""
    return docs.select("doc_id", score(F.col("text"), model).alias("score"))
