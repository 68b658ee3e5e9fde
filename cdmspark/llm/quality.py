"""Text quality by logistic regression over hashed word n-grams.

Tokens are words and runs of punctuation.  Single tokens and pairs are hashed into a fixed number
of slots, and a text's value in a slot is the share of its n-grams that fall there.  The weights
are fitted by follow-the-regularised-leader updates, which keep rare slots at zero, and a text's score is
the logistic function of the sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import SMALL_SLICE_BYTES, slices, split_runs, sums_by_text, with_id

SLOT_BITS = 18
#: Labelled texts that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_TEXTS = 6000
#: Texts at or above this score are worth keeping.
THRESHOLD = 0.3
#: Shares are small numbers; this brings them to the scale that the updates' rates suit.
VALUE_SCALE = 20.0

#: Stands for every pair of equal tokens, so that stuttering is learnt whatever the word.
_REPEATED = np.uint64(xxhash.xxh64_intdigest(b"repeated token"))

_BYTES = np.arange(256)
_ALPHANUMERIC = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
#: 0 white space, 1 letters and digits (all non-ASCII bytes among them), 2 punctuation and controls.
_KINDS = np.where(np.isin(_BYTES, [9, 10, 11, 12, 13, 32]), 0, np.where(_ALPHANUMERIC, 1, 2)).astype(np.int8)


def ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every token and of every pair it begins (else again its own), and each text's first row."""
    tokens = split_runs(texts, _KINDS)
    distinct, codes = tokens.distinct()
    hashed = np.array([xxhash.xxh64_intdigest(t) for t in distinct.to_pylist()], np.uint64)[codes]
    pair = hashed.copy()
    pair[:-1] = pair[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashed[1:]
    pair[:-1][hashed[:-1] == hashed[1:]] = _REPEATED
    last = tokens.first[1:][np.diff(tokens.first) > 0] - 1
    pair[last] = hashed[last]
    return (np.stack([hashed, pair], axis=1) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), tokens.first


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SMALL_SLICE_BYTES):
            found, first = ngram_slots(part["text"])
            counted = [np.unique(found[a:b], return_counts=True) for a, b in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({
                "label": part["label"],
                "slots": pa.array([s.astype(np.int32) for s, _ in counted], pa.list_(pa.int32())),
                "shares": pa.array(
                    [(n / max(n.sum(), 1)).astype(np.float32) for _, n in counted], pa.list_(pa.float32())
                ),
            })


def fit_ftrl(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    passes: int = 4,
    rate: float = 0.5,
    smoothing: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Weights and bias from ``(label, slots, shares)`` rows, in several passes in a fixed random order."""
    size = 1 << SLOT_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        pulled = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == size, 0, l1), 0)
        return -pulled / ((smoothing + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(0)
    rows = [(y, np.append(slots, size), np.append(shares * VALUE_SCALE, 1.0)) for y, slots, shares in rows]
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            label, at, x = rows[i]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            moved = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate
            z[at] += gradient - moved * w
            n[at] += gradient**2
    final = weights(np.arange(size + 1))
    return final[:-1].astype(np.float32), float(final[-1])


def fit_quality(
    labelled: DataFrame, text_column: str = "text", label_column: str = "quality"
) -> tuple[np.ndarray, float]:
    """A model from texts labelled 1 (good) or 0; rows without a label are left out.

    Features are counted by the executors.  The caller bounds the rows, see :func:`training_ids`.
    """
    features = (
        labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
        .where("label is not null")
        .mapInArrow(_feature_rows, "label int, slots array<int>, shares array<float>")
        .toArrow()
    )
    return fit_ftrl([
        (y, slots.values.to_numpy(), shares.values.to_numpy())
        for y, slots, shares in zip(features["label"].to_pylist(), features["slots"], features["shares"], strict=True)
    ])


def training_ids(labels: DataFrame, id_column: str, label_column: str, limit: int = TRAINING_TEXTS) -> DataFrame:
    """At most ``limit`` labelled ids, spread evenly by a hash, with one label each."""
    return (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(id_column).agg(F.min(label_column).alias(label_column))
        .orderBy(F.xxhash64(id_column), id_column)
        .limit(limit)
    )


def quality_scores(
    documents: DataFrame, model: tuple[np.ndarray, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``score`` of every text, from 0 to 1, higher for better texts, with the id column.

    A null, empty or blank text has the score of the model's bias alone.
    """
    weights, bias = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SMALL_SLICE_BYTES):
                found, first = ngram_slots(part["text"])
                total = sums_by_text(weights[found].sum(axis=1), first)
                margin = bias + VALUE_SCALE * total / np.maximum(2 * np.diff(first), 1)
                yield pa.RecordBatch.from_pydict({"id": part["id"], "score": 1 / (1 + np.exp(-np.clip(margin, -35, 35)))})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, with_id(rows, "score double")).withColumnRenamed("id", id_column)
