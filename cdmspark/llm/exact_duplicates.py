"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is the polynomial of its bytes at a fixed base, modulo two primes.  Chunks are
hashed independently and combined by length-shifted arithmetic (:func:`combine`), so a huge text
needs no sequential pass.  Texts that share fingerprint and length are then compared for real,
chunk by chunk, with one reference text of their group; only what that comparison upholds counts as equal.

A group may hold a large part of all rows: its rows are dealt over several tasks, each with a copy
of the reference text, and no pairs are formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import Store
from .texts import LOWER_TABLE, SMALL_SLICE_BYTES, slices, text_bytes, with_id

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 741_103_597)
#: Bytes of one independently hashed chunk; sums of a chunk's terms stay far below 2**63.
CHUNK = 1 << 16
#: Rows of one group that are compared in the same task.
GROUP_SLICE = 2000


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out[:count]


_POWERS = [_powers(b, p, CHUNK) for b, p in zip(BASES, PRIMES, strict=True)]


def combine(left: tuple[int, int, int], right: tuple[int, int, int]) -> tuple[int, int, int]:
    """Fingerprint of two texts in a row, from (residue, residue, length) of each."""
    residues = (
        (a + b * pow(base, left[2], prime)) % prime
        for a, b, base, prime in zip(left, right, BASES, PRIMES, strict=False)
    )
    return (*residues, left[2] + right[2])


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 62-bit fingerprint for each text ``data[offsets[i]:offsets[i + 1]]``; an empty one has 0."""
    lengths = np.diff(offsets)
    chunks = -(-lengths // CHUNK)
    text = np.repeat(np.arange(len(lengths)), chunks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    start = offsets[text] + number * CHUNK
    place = np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    result = np.zeros(len(lengths), np.uint64)
    for base, prime, powers in zip(BASES, PRIMES, _POWERS, strict=True):
        residues = np.zeros(len(lengths), np.uint64)
        if len(text):
            terms = (data.astype(np.uint64) + np.uint64(1)) * powers[place]
            hashed = np.add.reduceat(terms, start) % np.uint64(prime)
            shift = _powers(pow(base, CHUNK, prime), prime, int(number.max()) + 1)
            hashed = hashed * shift[number] % np.uint64(prime)
            filled = np.flatnonzero(chunks)
            residues[filled] = np.add.reduceat(hashed, (np.cumsum(chunks) - chunks)[filled]) % np.uint64(prime)
        result = (result << np.uint64(31)) | residues
    return result.view(np.int64)


def _normalised(texts: pa.Array, ignore_case: bool) -> pa.Array:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not ignore_case:
        return texts
    return pa.array([t.translate(LOWER_TABLE) for t in texts.to_pylist()], pa.large_binary())


def _fingerprint_rows(ignore_case: bool, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SMALL_SLICE_BYTES):
                texts = _normalised(part["text"], ignore_case)
                data, offsets = text_bytes(texts)
                columns = {"id": part["id"], "fingerprint": fingerprints(data, offsets), "n_bytes": np.diff(offsets)}
                if with_text:
                    columns["body"] = texts.cast(pa.binary())
                else:
                    columns["text_sha256"] = [hashlib.sha256(t).hexdigest() for t in texts.to_pylist()]
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _same(left: memoryview, right: memoryview) -> bool:
    """Whether two texts are equal, read in step and left at the first chunk that differs."""
    return len(left) == len(right) and all(
        left[at : at + CHUNK] == right[at : at + CHUNK] for at in range(0, len(left), CHUNK)
    )


def _collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys under which some text differs from the first one; rows come sorted by key and share."""
    key, reference = None, memoryview(b"")
    for batch in batches:
        found = set()
        keys = zip(*(batch[c].to_pylist() for c in ("fingerprint", "n_bytes", "share")), strict=True)
        for row, body in zip(keys, batch["body"], strict=True):
            text = memoryview(body.as_buffer())
            if row != key:
                key, reference = row, text
            elif not _same(reference, text):
                found.add(row[:2])
        yield pa.RecordBatch.from_pydict({
            "fingerprint": pa.array([f for f, _ in found], pa.int64()),
            "n_bytes": pa.array([n for _, n in found], pa.int64()),
        })


def exact_duplicates(
    documents: DataFrame, store: Store, id_column: str = "doc_id", text_column: str = "text", ignore_case: bool = True
) -> DataFrame:
    """Group rows whose texts are identical, and choose the one with the largest id to stay.

    ``ignore_case`` ignores the case of A-Z only.  Returns a row for each input row: the id column,
    ``keep_id``, ``group_size`` (rows), ``kept`` and ``text_sha256`` of the text as compared.  A null
    text counts as empty.  Rows that repeat both id and text count in ``group_size`` and share one
    verdict.  A null id stays only where every id of its group is null.  ``store`` holds the
    fingerprints between the steps.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = ["fingerprint", "n_bytes"]

    table = store.write(
        rows.mapInArrow(
            _fingerprint_rows(ignore_case, False),
            with_id(rows, "fingerprint bigint, n_bytes bigint, text_sha256 string"),
        ),
        "fingerprints",
    )
    shared = store.write(
        table.groupBy(*key)
        .agg(F.count("*").alias("n"), F.max("id").alias("reference_id"))
        .where("n > 1"),
        "shared_fingerprints",
    )

    is_reference = F.col("id").eqNullSafe(F.col("reference_id"))
    shares = F.ceil(F.col("n") / GROUP_SLICE).cast("int")
    texts = rows.mapInArrow(
        _fingerprint_rows(ignore_case, True), with_id(rows, "fingerprint bigint, n_bytes bigint, body binary")
    )
    compared = (
        texts.join(shared, key)
        .withColumn("is_reference", is_reference)
        .withColumn(
            "share",
            F.explode(
                F.when(is_reference, F.sequence(F.lit(0), shares - 1)).otherwise(
                    F.array(F.pmod(F.xxhash64("id"), shares).cast("int"))
                )
            ),
        )
        .select(*key, "share", "is_reference", "body")
        .repartition(*key, "share")
        .sortWithinPartitions(*key, "share", F.desc("is_reference"))
        .drop("is_reference")
    )
    collided = store.write(
        compared.mapInArrow(_collisions, "fingerprint bigint, n_bytes bigint").distinct(), "collisions"
    )

    # Where a fingerprint stands for different texts, their digests tell them apart.
    classed = table.join(collided.withColumn("collided", F.lit(True)), key, "left").withColumn(
        "variant", F.when(F.col("collided"), F.col("text_sha256")).otherwise("")
    )
    repeated = store.write(
        classed.groupBy(*key, "variant")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "groups",
    )
    result = classed.join(repeated, [*key, "variant"], "left").withColumn(
        "keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    )
    return result.select(
        F.col("id").alias(id_column),
        "keep_id",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
