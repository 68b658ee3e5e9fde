"""Frequent word phrases, and how much more often their parts occur together than apart.

Phrases are counted by dynamic itemset counting.  The corpus is dealt into shards that are scanned in a
circle.  Words are counted from the first scan on; a longer phrase is counted as soon as both phrases that
it consists of but for one word have been seen often enough, and for one full circle from there, which
makes its count exact.  Phrases of different lengths are thus counted in the same scans, and those with a
rare part never.

Tasks learn what to count from a table of fixed size: for the hash of each phrase, the scan since when it
has been frequent.  Where two phrases share a slot, a longer phrase may be counted in vain or early, but
still for one full circle.  The circles count phrases by their hashes, which is cheap and never too low; a
last scan counts the few frequent ones by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import Store
from .texts import LOWER_TABLE, slices, split_runs

#: Parts of the corpus that are scanned one after another.
SHARDS = 3
#: Slots, as a power of two, of the table that tells which phrases are frequent; one byte each.
SLOT_BITS = 22
_NEVER = 255

#: Full stops, commas and other signs that end a phrase, and line breaks; white space parts words.
_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_WORD_KINDS = (~_BREAKS & ~np.isin(np.arange(256), [9, 32])).astype(np.int8)
_LOWER = np.frombuffer(LOWER_TABLE, np.uint8)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _looked_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The entries of the hashes' slots; a slot is the first bits of a hash."""
    return table[(hashes >> np.uint64(65 - len(table).bit_length())).astype(np.int64)]


def _one_row(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice of text: its distinct words, and all texts as places among them, -1 between phrases.

    A word of one group is another word than the same one of another group.
    """
    for part in (part for batch in batches for part in slices(batch, "text")):
        words = split_runs(part["text"], _WORD_KINDS)
        breaks = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.start]
        words.data = _LOWER[words.data]
        text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
        groups = part["group"].dictionary_encode()
        group = groups.indices.to_numpy()[text]
        spelt, codes = words.distinct()
        _, example, ids = np.unique(codes * np.int64(len(groups.dictionary)) + group, return_index=True, return_inverse=True)
        seeds = [xxhash.xxh64_intdigest(name.encode()) for name in groups.dictionary.to_pylist()]
        spellings, group = spelt.take(pa.array(codes[example])), group[example]
        hashes = [xxhash.xxh64_intdigest(w, seed=seeds[g]) for w, g in zip(spellings.to_pylist(), group.tolist(), strict=True)]
        begins = np.ones(len(ids), bool)
        begins[1:] = (text[1:] != text[:-1]) | (breaks[1:] != breaks[:-1])
        placed = np.full(len(ids) + int(begins.sum()), -1, np.int32)
        placed[np.arange(len(ids)) + np.cumsum(begins)] = ids
        yield pa.RecordBatch.from_pydict({
            "words": _one_row(spellings.cast(pa.large_string()).cast(pa.string())),
            "groups": _one_row(groups.dictionary.take(pa.array(group))),
            "hashes": _one_row(pa.array(np.array(hashes, np.uint64).view(np.int64))),
            "ids": _one_row(pa.array(placed)),
        })


def _encoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, np.ndarray]]:
    """Each encoded slice of text with its ids and the hash of the word at each place."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].values for name in batch.schema.names}
            if len(row["hashes"]):
                ids = row["ids"].to_numpy()
                yield row, ids, row["hashes"].to_numpy().view(np.uint64)[ids]


def _count_due_phrases(scan: int, shards: int, since: list[np.ndarray]):
    """A function for Arrow batches that counts, by hash, all phrases whose circle includes this scan."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, hashed in _encoded_rows(batches):
            together, phrase, started = ids >= 0, hashed, np.zeros(len(ids), np.uint8)
            for length in range(1, len(since) + 1):
                if length > 1:
                    frequent = _looked_up(since[length - 2], phrase)
                    started = np.maximum(frequent[:-1], frequent[1:])
                    together = together[:-1] & (ids[length - 1 :] >= 0)
                    phrase = phrase[:-1] * _MIX + hashed[length - 1 :]
                for first_scan in range(max(scan - shards + 1, 0), scan + 1):
                    found, counts = np.unique(phrase[together & (started == first_scan)], return_counts=True)
                    if len(found):
                        yield pa.RecordBatch.from_pydict({
                            "length": pa.array(np.full(len(found), length, np.int32)),
                            "started": pa.array(np.full(len(found), first_scan, np.int32)),
                            "hash": pa.array(found.view(np.int64)),
                            "n": pa.array(counts, pa.int64()),
                        })

    return count


def _spell_frequent_phrases(since: list[np.ndarray]):
    """A function for Arrow batches that counts frequent phrases by their words, and all words of a group with length 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, hashed in _encoded_rows(batches):
            groups = row["groups"].dictionary_encode()
            words = np.bincount(groups.indices.to_numpy()[ids[ids >= 0]], minlength=len(groups.dictionary))
            yield _counted(groups.dictionary, pa.array([""] * len(words), pa.string()), 0, words)
            together, phrase = ids >= 0, hashed
            for length, known in enumerate(since, 1):
                if length > 1:
                    together = together[:-1] & (ids[length - 1 :] >= 0)
                    phrase = phrase[:-1] * _MIX + hashed[length - 1 :]
                at = np.flatnonzero(together)
                at = at[_looked_up(known, phrase[at]) != _NEVER]
                same = ids[at].astype(np.int64)
                for k in range(1, length):
                    if k > 1:
                        same = np.unique(same, return_inverse=True)[1]
                    same = same * len(row["words"]) + ids[at + k]
                _, first, counts = np.unique(same, return_index=True, return_counts=True)
                parts = [row["words"].take(pa.array(ids[at[first] + k])) for k in range(length)]
                spelt = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
                yield _counted(row["groups"].take(pa.array(ids[at[first]])), spelt, length, counts)

    return count


def _counted(groups: pa.Array, phrases: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
    lengths = pa.array(np.full(len(counts), length, np.int32))
    return pa.RecordBatch.from_pydict({"group": groups, "phrase": phrases, "length": lengths, "n": pa.array(counts, pa.int64())})


def phrase_totals(documents: DataFrame, store: Store, min_count: int, longest: int = 3, shards: int = SHARDS) -> DataFrame:
    """``group, length, phrase, n``: exact counts of all phrases of up to ``longest`` words that occur ``min_count`` times.

    ``documents`` has ``group`` (text, not null) and ``text``.  A row of length 0 has the number of all words of its group.
    """
    encoded = documents.select("group", "text").mapInArrow(
        _encoded, "words array<string>, groups array<string>, hashes array<bigint>, ids array<int>"
    )
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    shard = ((F.spark_partition_id() + row_in_task) % shards).cast("int")
    dealt = store.write(encoded.withColumn("shard", shard), "shards", partition_by=["shard"])
    since = [np.full(1 << SLOT_BITS, _NEVER, np.uint8) for _ in range(longest)]
    key = ["length", "started", "hash"]
    counting, scan, last = None, 0, 0
    while scan < last + shards:
        counted = dealt.where(F.col("shard") == scan % shards).drop("shard").mapInArrow(
            _count_due_phrases(scan, shards, since), "length int, started int, hash bigint, n bigint"
        )
        if counting is not None:
            counted = counted.unionByName(counting)
        totals = store.write(counted.groupBy(*key).agg(F.sum("n").alias("n")), f"totals_{scan}")
        scan += 1
        # Phrases that have been counted for a full circle are done.
        counting = totals.where(F.col("started") + shards > scan)
        slot = F.shiftrightunsigned("hash", 64 - SLOT_BITS).cast("int").alias("slot")
        frequent = totals.where(F.col("n") >= min_count).select("length", slot).distinct().toArrow()
        lengths, slots = frequent["length"].to_numpy(), frequent["slot"].to_numpy()
        for length, known in enumerate(since, 1):
            new = slots[lengths == length]
            new = new[known[new] == _NEVER]
            known[new] = scan
            if len(new) and length < longest:
                last = scan
    # Counts by hash are never too low.  What they leave is counted by its words.
    spelt = dealt.drop("shard").mapInArrow(_spell_frequent_phrases(since), "group string, phrase string, length int, n bigint")
    totals = spelt.groupBy("group", "phrase", "length").agg(F.sum("n").alias("n"))
    return store.write(totals.where((F.col("n") >= min_count) | (F.col("length") == 0)), "phrases")


def collocations(
    documents: DataFrame,
    store: Store,
    min_count: int = 10,
    longest: int = 3,
    within_percent: int = 50,
    limit: int = 2000,
    group_column: str = "lang",
    text_column: str = "text",
    shards: int = SHARDS,
) -> DataFrame:
    """The ``limit`` strongest collocations of each group: the group, ``rank, phrase, a, l, r, n, score``.

    Texts are lower-cased in A-Z.  A phrase is two to ``longest`` words with only spaces or tabs between, and occurs ``a`` times,
    ``min_count`` at least.  Cut into two parts that occur ``l`` and ``r`` times, it scores floor(1,000,000 a a / (l r)) at the cut
    where this is lowest, the first of equal ones.  Phrases within a longer one that has ``within_percent`` of their occurrences
    are left out.  ``n`` counts the group's words.  Ties rank by ``a``, descending, then by phrase.

    A missing group is named ``und``; null texts are empty.  Repeated rows count each time.
    """
    rows = documents.select(F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("group"), F.col(text_column).alias("text"))
    totals = phrase_totals(rows, store, min_count, longest, shards)
    words, frequent = totals.where("length = 0").select("group", "n"), totals.where("length > 0")
    phrases = frequent.where("length > 1").withColumnRenamed("n", "a")

    # A phrase with a part of the occurrences of a much longer one also has it of one that is one word longer.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)")))
    longer = phrases.where("length > 2").select("group", inner.alias("phrase"), "a").groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    whole = (
        phrases.join(longer, ["group", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < within_percent * F.col("a"), F.lit(True))).drop("longer")
    )
    cuts = store.write(
        whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', cut - length)")),
        "cuts",
    )
    left = frequent.select("group", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = frequent.select("group", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Products of counts may pass 64 bits, not 38 digits.
    score = F.expr(
        "(cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))"
        " div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"
    )
    lowest = (
        cuts.join(left, ["group", "left"]).join(right, ["group", "right"])
        .groupBy("group", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    )
    order = Window.partitionBy("group").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (
        lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).join(words, "group")
        .select(F.col("group").alias(group_column), "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )
