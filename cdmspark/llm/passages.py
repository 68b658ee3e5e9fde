"""Remove passages that occur more than once in a corpus.

A window is a fixed number of consecutive words.  It recurs if its words also stand elsewhere, and
every word in a recurring window goes.  Three passes find them without sorting all windows:

1. Every window names an anchor, the phrase in it with the smallest hash.  Equal windows name equal
   anchors, so a window whose anchor stands nowhere else cannot recur.  Where all occurrences of an anchor
   have the same surroundings, every window around it recurs, and that settles it.
2. For the other anchors the windows themselves are counted, which confirms the recurring ones.
3. Documents are dealt into shards.  The recurring passages of each shard are compiled into
   Aho-Corasick automata, and all its documents run through them to locate every occurrence.

What is counted is first summed up for each slice of documents, so a passage that many documents share does
not weigh on one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import Store
from .texts import SMALL_SLICE_BYTES, Words, slices, split_words, whole_keys, with_id

WINDOW_WORDS = 35
#: Text that one shard holds, about; a task has the documents of a shard in memory.
SHARD_BYTES = 16 << 20

_COUNTED = "shard int, key bigint, detail bigint, n bigint"
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class _Phrases:
    """Hashes of any phrase in a row of words, as differences of running sums."""

    def __init__(self, words: np.ndarray, factor: int):
        factors = np.full(len(words) + 1, factor, np.uint64)
        factors[0] = 1
        back = np.full(len(words) + 1, pow(factor, -1, 2**64), np.uint64)
        back[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(factors)[:-1])])
        self.back = np.cumprod(back)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


class _Windows:
    """The windows of some texts: where each starts, its anchor, and hashes of both."""

    def __init__(self, texts: pa.Array, size: int):
        self.words: Words = split_words(texts)
        distinct, codes = self.words.distinct()
        hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()], np.uint64)[codes]
        self.phrase, self.second = (_Phrases(hashed, f) for f in _FACTORS)
        first, self.size = self.words.first, size
        usable = np.maximum(np.diff(first) - size + 1, 0)
        self.text = np.repeat(np.arange(len(usable)), usable)
        self.start = np.arange(len(self.text)) + np.repeat(first[:-1] - (np.cumsum(usable) - usable), usable)

        span = size // 2 + 1
        choices = size - span + 1
        at = np.arange(max(len(codes) - span + 1, 0))
        value = self.phrase(at, at + span)
        best, reach = at, 1
        while reach < choices:  # the leftmost smallest phrase among the next ``reach`` ones
            step = min(reach, choices - reach)
            left, right = best[: max(len(best) - step, 0)], best[step:]
            best, reach = np.where(value[right] < value[left], right, left), reach + step
        self.anchor = best[self.start]
        self.key = value[self.anchor]

    def hashes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self.start[chosen]
        return self.phrase(start, start + self.size), self.second(start, start + self.size)


def _counted(shard: np.ndarray, key: np.ndarray, detail: np.ndarray) -> pa.RecordBatch:
    """Equal rows with their number."""
    order = np.lexsort((detail, key, shard))
    shard, key, detail = shard[order], key[order], detail[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (shard[1:] != shard[:-1]) | (key[1:] != key[:-1]) | (detail[1:] != detail[:-1])
    at = np.flatnonzero(fresh)
    return pa.RecordBatch.from_pydict({
        "shard": shard[at].astype(np.int32), "key": key[at], "detail": detail[at],
        "n": np.diff(np.append(at, len(key))),
    })


def _anchor_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SMALL_SLICE_BYTES):
                found = _Windows(part["text"], size)
                if not len(found.start):
                    continue
                # Windows with the same anchor stand in a row; their words are the anchor's surroundings.
                begins = np.flatnonzero(np.diff(found.anchor, prepend=-1) | np.diff(found.text, prepend=-1))
                ends = np.append(begins[1:], len(found.start)) - 1
                around = found.second(found.start[begins], found.start[ends] + size)
                around ^= (found.anchor[begins] - found.start[begins]) << 32 ^ (ends - begins)
                yield _counted(part["shard"].to_numpy()[found.text[begins]], found.key[begins], around)

    return run


def _recurring_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with several occurrences, and whether their surroundings differ, for each shard."""
    for table in whole_keys(batches, "key"):
        key, detail = table["key"].to_numpy(), table["detail"].to_numpy()
        at = np.flatnonzero(np.diff(key, prepend=key[0] - 1) != 0)
        group = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(key))))
        often = np.add.reduceat(table["n"].to_numpy(), at) > 1
        mixed = np.minimum.reduceat(detail, at) != np.maximum.reduceat(detail, at)
        kept = often[group]
        yield pa.RecordBatch.from_pydict({
            "shard": table["shard"].to_numpy()[kept], "key": key[kept], "mixed": mixed[group][kept]
        })


def _recurring_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with several occurrences, for each shard; two hashes tell windows apart."""
    for table in whole_keys(batches, "key"):
        key, detail = table["key"].to_numpy(), table["detail"].to_numpy()
        order = np.lexsort((detail, key))
        key, detail = key[order], detail[order]
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (detail[1:] != detail[:-1])
        at = np.flatnonzero(fresh)
        often = np.add.reduceat(table["n"].to_numpy()[order], at) > 1
        kept = np.repeat(often, np.diff(np.append(at, len(key))))
        yield pa.RecordBatch.from_pydict({"shard": table["shard"].to_numpy()[order][kept], "key": key[kept]})


def _window_rows(size: int):
    def run(documents: pa.Table, anchors: pa.Table) -> pa.Table:
        counted = [_counted(*np.zeros((3, 0), np.int64))]
        keys = np.unique(anchors["key"].to_numpy())
        for batch in documents.combine_chunks().to_batches() if len(keys) else []:
            for part in slices(batch, "text", SMALL_SLICE_BYTES):
                found = _Windows(part["text"], size)
                chosen = np.flatnonzero(np.isin(found.key, keys))
                counted.append(_counted(np.full(len(chosen), part["shard"][0].as_py()), *found.hashes(chosen)))
        return pa.Table.from_batches(counted)

    return run


def _located(texts: list[bytes], first: np.ndarray, recurring: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Each text's words, and which of them stand in a recurring passage of any of the texts.

    ``recurring`` marks words that are known to, over all texts in a row.  Bytes stand for
    themselves as characters, so that places in the automaton's input are places in the text.
    """
    automaton = ahocorasick.Automaton()
    split = [t.split() for t in texts]
    for words, low, high in zip(split, first, first[1:], strict=False):
        edges = np.flatnonzero(np.diff(recurring[low:high].astype(np.int8), prepend=0, append=0))
        for a, b in edges.reshape(-1, 2).tolist():
            passage = (b" " + b" ".join(words[a:b]) + b" ").decode("latin-1")
            automaton.add_word(passage, (len(passage), b - a))
    if len(automaton):
        automaton.make_automaton()
    for words in split:
        removed = np.zeros(len(words) + 1, np.int64)
        if len(automaton) and words:
            line = (b" " + b" ".join(words) + b" ").decode("latin-1")
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            for place, (_, count) in automaton.iter(line):
                last = int(np.searchsorted(ends, place)) + 1
                removed[last - count] += 1
                removed[last] -= 1
        yield words, np.cumsum(removed[:-1]) > 0


def _removal_rows(size: int, rejoin_all: bool):
    def run(documents: pa.Table, found_keys: pa.Table) -> pa.Table:
        whole = found_keys["whole"].to_numpy()
        anchors, windows = (np.unique(found_keys["key"].to_numpy()[whole == w]) for w in (True, False))
        n_words, n_removed, texts = [], [], []
        for batch in documents.combine_chunks().to_batches():
            for part in slices(batch, "text", SMALL_SLICE_BYTES):
                found = _Windows(part["text"], size)
                every = np.arange(len(found.start))
                hit = np.isin(found.key, anchors) | np.isin(found.hashes(every)[0], windows)
                covered = np.zeros(len(found.words.start) + 1, np.int64)
                np.add.at(covered, found.start[hit], 1)
                np.add.at(covered, found.start[hit] + size, -1)
                plain = part["text"].cast(pa.binary()).fill_null(b"").to_pylist()
                located = _located(plain, found.words.first, np.cumsum(covered[:-1]) > 0)
                for text, (words, removed) in zip(plain, located, strict=True):
                    n_words.append(len(words))
                    n_removed.append(int(removed.sum()))
                    if n_removed[-1]:
                        words = [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone]
                    texts.append(b" ".join(words) if rejoin_all or n_removed[-1] else text)
        return pa.table({
            "id": documents["id"], "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
        })

    return run


def remove_repeated_passages(
    documents: DataFrame,
    store: Store,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    rejoin_all: bool = True,
) -> DataFrame:
    """Remove every word covered by a window whose words also start elsewhere in the corpus.

    The same document counts as elsewhere, also where the two overlap, and windows are judged on
    the input.  Words are parted by ASCII white space and compared as they are.  Returns a row for
    each input row: the id column, ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by
    single spaces.  Without ``rejoin_all``, texts that lose nothing keep their white space.  A null text has no
    words; texts shorter than a window lose nothing.  The id may have any type that can be hashed and need not be unique.
    """
    size = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    shards = -(-size // SHARD_BYTES) or 1
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn(
        "shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards)).cast("int")
    )
    by_shard = rows.groupBy("shard")

    def sorted_by_key(counted: DataFrame) -> DataFrame:
        return counted.repartition("key").sortWithinPartitions("key")

    anchors = store.write(
        sorted_by_key(rows.select("shard", "text").mapInArrow(_anchor_rows(window_words), _COUNTED))
        .mapInArrow(_recurring_anchors, "shard int, key bigint, mixed boolean"),
        "recurring_anchors",
    )
    windows = store.write(
        sorted_by_key(
            rows.select("shard", "text").groupBy("shard")
            .cogroup(anchors.where("mixed").select("shard", "key").groupBy("shard"))
            .applyInArrow(_window_rows(window_words), _COUNTED)
        ).mapInArrow(_recurring_windows, "shard int, key bigint"),
        "recurring_windows",
    )
    found = (
        anchors.where("not mixed").select("shard", "key", F.lit(True).alias("whole"))
        .unionByName(windows.withColumn("whole", F.lit(False)))
    )
    return (
        by_shard.cogroup(found.groupBy("shard"))
        .applyInArrow(
            _removal_rows(window_words, rejoin_all), with_id(rows, "n_words bigint, n_removed bigint, kept_text string")
        )
        .withColumnRenamed("id", id_column)
    )
