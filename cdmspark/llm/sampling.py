"""Document fingerprints by consistent weighted sampling.

A text is a weighted set of its words.  Each place of the fingerprint draws one word by gamma
variables that depend only on the word and the place, so two texts draw the same sample there with a
probability equal to their generalised Jaccard similarity: the sum of smaller weights by the sum of
larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import single_keys, slices, split_words, with_id

PLACES = 64
#: Text of one part of a document sequence, about.
PART_BYTES = 8 << 20
#: Words whose variables are drawn at a time, to bound memory.
_DRAWN = 1 << 14

_PLACE_SEEDS = np.random.default_rng(7).integers(1, 2**63, (5, PLACES), np.uint64) | np.uint64(1)


def _uniform(hashed: np.ndarray, which: int) -> np.ndarray:
    """A number between 0 and 1 for every word and place."""
    mixed = (hashed[:, None] ^ _PLACE_SEEDS[which]) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _PLACE_SEEDS[which]
    return ((mixed >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)


def _draws(hashed: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every weighted word and place: its rank value, the smallest of which is drawn, and its sample."""
    rate = -np.log(_uniform(hashed, 0) * _uniform(hashed, 1))
    level = -np.log(_uniform(hashed, 2) * _uniform(hashed, 3))
    shift = _uniform(hashed, 4)
    step = np.floor(np.log(weight.astype(np.float32))[:, None] / rate + shift)
    sample = (hashed[:, None] + step.astype(np.int64).view(np.uint64)) * np.uint64(0x94D049BB133111EB)
    return np.log(level) - rate * (step - shift + 1), (sample >> np.uint64(48)).astype(np.uint16)


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of ``PLACES`` 16-bit samples for every text; all zero for a text without words.

    A word weighs its number of occurrences, times more the longer it is, because long words say
    more about a text than short ones.
    """
    words = split_words(texts)
    distinct, codes = words.distinct()
    names = distinct.to_pylist()
    hashed = np.array([xxhash.xxh64_intdigest(w) for w in names], np.uint64)
    importance = np.maximum(np.fromiter(map(len, names), np.int64, len(names)) - 3, 1) ** 2

    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    held, count = np.unique(text * max(len(names), 1) + codes, return_counts=True)
    text, code = np.divmod(held, max(len(names), 1))
    weighted, row = np.unique(code << 32 | count, return_inverse=True)
    code, count = weighted >> 32, weighted & 0xFFFFFFFF
    ranks = np.empty((len(weighted), PLACES), np.float32)
    samples = np.empty((len(weighted), PLACES), np.uint16)
    for at in range(0, len(weighted), _DRAWN):
        part = slice(at, at + _DRAWN)
        ranks[part], samples[part] = _draws(hashed[code[part]], importance[code[part]] * count[part])

    out = np.zeros((len(texts), PLACES), np.uint16)
    bounds, places = np.searchsorted(text, np.arange(len(texts) + 1)), np.arange(PLACES)
    for i, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        if high > low:
            own = row[low:high]
            out[i] = samples[own[ranks[own].argmin(axis=0)], places]
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of fingerprints, row by row."""
    return (left == right).mean(axis=1)


def _printed(signature: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in signature]


def document_fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``fingerprint``, hexadecimal digits, for every text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"id": part["id"], "fingerprint": _printed(signatures(part["text"]))})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, with_id(rows, "fingerprint string")).withColumnRenamed("id", id_column)


def _with_successors(rows: DataFrame) -> DataFrame:
    """Deal rows into parts by descending id, each followed by the first row of the next part.

    The part boundaries are ids themselves, so the row that begins a part is known beforehand and
    is sent to two parts: as ``guest`` it only ends the part before.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // PART_BYTES) or 1
    shares = [i / count for i in range(1, count)] + [1.0]
    found = rows.agg(F.percentile_approx("id", shares, 10_000), F.max("id")).first()
    heads = np.unique(np.array([*(found[0] or []), *([] if found[1] is None else [found[1]])], np.int64))[::-1]

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        wanted = ids.fillna(np.iinfo(np.int64).min).astype("int64").to_numpy()
        return pd.Series(np.maximum(np.searchsorted(-heads, -np.maximum(wanted, -(2**63) + 1), "right") - 1, 0))

    parts = max(len(heads), 1)
    begins = F.array_contains(F.lit(heads.tolist() or [0]), F.col("id")) if len(heads) else F.lit(True)
    own, before = F.col("own"), F.pmod(F.col("own") - 1, F.lit(parts)).cast("int")
    places = F.when(
        F.coalesce(begins, F.lit(False)),
        F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")),
                F.struct(before.alias("part"), F.lit(True).alias("guest"))),
    ).otherwise(F.array(F.struct(own.alias("part"), F.lit(False).alias("guest"))))
    return (
        rows.withColumn("own", part_of("id"))
        .select("id", "text", F.inline(places))
        .repartition("part")
        .sortWithinPartitions("part", "guest", F.desc_nulls_last("id"), F.xxhash64("text"))
    )


def successor_comparison(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Compare every text with an edited copy of it and with the text that follows by descending id.

    The copy's last third, in code points, is replaced by as many from the beginning of the next
    text, or all that it has; after the last text comes the first.  Returns the id column, ``n_chars``,
    ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null texts are empty.  Ids are integers; rows without one come last, and rows that share one
    follow each other by a hash of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in single_keys(batches, "part"):
            guests = table["guest"].to_numpy()
            own = int(np.searchsorted(guests, True))
            table = table.slice(0, own + 1).combine_chunks()  # one guest is enough
            texts = [t or "" for t in table["text"].to_pylist()]
            following = signatures(pa.array(texts[own:]))
            done = []
            at = 0
            for part in slices(table.slice(0, own).to_batches()[0], "text") if own else []:
                low, at = at, at + part.num_rows
                plain = texts[low:at]
                edited = [
                    t[: len(t) - len(t) // 3] + after[: len(t) // 3]
                    for t, after in zip(plain, texts[low + 1 : at + 1], strict=True)
                ]
                done.append((part["id"], [len(t) for t in plain], edited, signatures(pa.array(plain)), signatures(pa.array(edited))))
            for i, (ids, sizes, edited, signature, other) in enumerate(done):
                after = np.concatenate([signature[1:], done[i + 1][3][:1] if i + 1 < len(done) else following[:1]])
                yield pa.RecordBatch.from_pydict({
                    "id": ids, "n_chars": pa.array(sizes, pa.int64()), "edited_text": edited,
                    "fingerprint": _printed(signature), "edited_fingerprint": _printed(other),
                    "near_edited": likeness(signature, other), "near_next": likeness(signature, after),
                })

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return _with_successors(rows).mapInArrow(
        run,
        "id bigint, n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    ).withColumnRenamed("id", id_column)
