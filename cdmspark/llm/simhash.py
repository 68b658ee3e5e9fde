"""Near duplicates by SimHash, with links confirmed through tables of pivot distances.

A fingerprint's pivot distances are its Hamming distances to many fixed reference fingerprints.
By the triangle inequality two fingerprints within ``max_bits`` of each other differ by at most
``max_bits`` in every one of these coordinates, so a pair whose largest difference is greater is discarded
unseen, and only the rest is compared bit by bit.

Pivot distances alone cannot divide the work over machines, so pairs are sought among fingerprints
that agree on some blocks of bits.  With ``max_bits + 2`` blocks, two near fingerprints agree on
two blocks at least, so no link is lost.  Bucket sizes are counted first; a large bucket is
divided, and each pair of its parts is compared in a task of its own.  A task reports a spanning
forest of the links that it finds, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import Store
from .components import connected_components, forest
from .texts import LOWER_TABLE, whole_keys, with_id

HASH_SEED = 42
#: Reference fingerprints of the distance table.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, np.uint64)
#: Fingerprints of one bucket that a single task compares with each other.
BUCKET_PART = 4000


def simhash(text: bytes, words_per_shingle: int) -> int:
    """64-bit SimHash of the lower-cased text's word shingles, repeats included; 0 without words.

    A bit is set where more than half of the shingles' XXH64 values have it set.
    """
    words = text.translate(LOWER_TABLE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    width = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts, (ends - 1).tolist()[width - 1 :], strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = bits.sum(axis=0, dtype=np.int32) * 2 > len(hashes)
    return int(np.packbits(votes, bitorder="little").view("<i8")[0])


def _fingerprint_rows(words_per_shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).fill_null(b"")
            found = [simhash(t.as_py(), words_per_shingle) for t in texts]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "fingerprint": pa.array(found, pa.int64())})

    return run


def block_masks(max_bits: int) -> list[int]:
    """Masks of every two of ``max_bits + 2`` blocks, as signed 64-bit numbers."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]


def near_pairs(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of near fingerprints within the same bucket; equal buckets stand together.

    The pairs come in portions: all neighbours, then all at distance two, and so on.  Rows of a
    bucket are ordered by their first pivot distance, so a row is done once the next one is too far.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    bucket, prints, table = bucket[order], prints[order], table[order]
    left = np.arange(len(prints))
    for gap in range(1, len(prints)):
        left = left[left + gap < len(prints)]
        right = left + gap
        left = left[(bucket[left] == bucket[right]) & (table[right, 0] - table[left, 0] <= max_bits)]
        if not len(left):
            return
        right = left + gap
        close = np.abs(table[left] - table[right]).max(axis=1) <= max_bits
        a, b = left[close], right[close]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        yield order[a[near]], order[b[near]]


def _link_rows(max_bits: int):
    def links(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        values, label = prints.view(np.int64), np.arange(len(prints))
        kept: list[tuple[int, int]] = []
        for a, b in near_pairs(bucket, prints, max_bits):
            fresh = label[a] != label[b]
            if fresh.any():
                pairs = list(zip(label[a[fresh]].tolist(), label[b[fresh]].tolist(), strict=True))
                merged = forest(iter(pairs))
                kept += [(x, low) for x, low in merged.items() if x != low]
                move = np.arange(len(label))
                move[list(merged)] = list(merged.values())
                label = move[label]
        a, b = (np.array([k[i] for k in kept], np.int64) for i in (0, 1))
        return pa.RecordBatch.from_pydict({"a": values[a], "b": values[b]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "bucket"):
            yield links(table["bucket"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64))

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Two fingerprints are connected by these links exactly if they are by all near pairs.
    """
    masks = F.array(*(F.lit(m) for m in block_masks(max_bits)))
    keyed = prints.select(
        "fingerprint",
        F.explode(F.transform(masks, lambda m, i: F.xxhash64(i, m.bitwiseAND(F.col("fingerprint"))))).alias("bucket"),
    )
    large = (
        keyed.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_PART)
        .select("bucket", F.ceil(F.col("n") / BUCKET_PART).cast("int").alias("parts"))
    )
    part, parts = F.pmod(F.xxhash64("fingerprint"), F.col("parts")), F.col("parts")
    dealt = (
        keyed.join(large, "bucket", "left")
        .select(
            "fingerprint",
            F.explode(
                F.when(parts.isNull(), F.array("bucket")).otherwise(
                    F.transform(
                        F.array_remove(F.sequence(F.lit(0), parts - 1), part.cast("int")),
                        lambda other: F.xxhash64("bucket", F.least(part, other), F.greatest(part, other)),
                    )
                )
            ).alias("bucket"),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return dealt.mapInArrow(_link_rows(max_bits), "a bigint, b bigint")


def simhash_groups(
    documents: DataFrame,
    store: Store,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_shingle: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``max_bits`` differing bits or fewer.

    Returns a row for each input row: the id column, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links reach, its own included.  Null texts and texts
    without words have fingerprint zero, which is linked like any other.  Ids are numbers; a null
    id belongs to its component but names none, unless all its ids are null.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    table = store.write(
        rows.mapInArrow(_fingerprint_rows(words_per_shingle), with_id(rows, "fingerprint bigint")), "simhashes"
    )
    prints = store.write(table.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct_simhashes")
    components = connected_components(near_links(prints, max_bits), store, "simhash_links")
    placed = prints.join(components, prints["fingerprint"] == components["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return table.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
