"""Pack tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters for the plan, and there are at most as many
lengths as tokens in a sequence, so the plan is made from that small table.  Lengths are taken from the longest
down.  The gap that one leaves is looked up among the sums of one, two and three lengths still
available; a hit fills the sequence exactly and is repeated as often as the counts allow.  What
finds no exact complement goes into the tightest gap that holds it.

Pieces learn their places from their rank among the pieces of their length.  Ranks are
counted per task and then shifted, so no length, however frequent, is gathered anywhere.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import Store
from .texts import distinct_spans, gathered, slices, text_bytes, with_id

SEQUENCE_TOKENS = 2048
END_ID = 0

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Lead bytes of two-byte characters none of which is white space.
_PLAIN_PAIR = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xDF)
#: Stretches of text that are encoded in one go.
_JOINED = 2000
#: How far the key of a place in the plan is shifted to hold the length above the rank.
_RANK_BITS = 44


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the stretches that a byte-level tokenizer handles independently, and each text's first.

    Such tokenizers split texts into words with the white space before them.  A cut is safe before
    white space that follows a character which certainly is none.
    """
    space = _SPACE[data]
    solid = ~space & (data < 128)
    solid[1:] |= (data[1:] >= 128) & _PLAIN_PAIR[data[:-1]]
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & solid[:-1]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(cut)
    return start, np.searchsorted(start, offsets)


def token_widths(tokenizer) -> np.ndarray:
    """The bytes of text that each id of a byte-level tokenizer stands for."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one letter for each byte
    for number, token in tokenizer.get_added_tokens_decoder().items():
        widths[number] = len(token.content.encode())
    return widths


def _apart(spans: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all spans in a row, and how many each has."""
    encoded = [e.ids for e in tokenizer.encode_batch_fast(spans.cast(pa.large_string()).to_pylist(), add_special_tokens=False)]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes


def _joined(spans: pa.Array, tokenizer, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for spans between which a cut is safe in any order.

    Many are encoded as one text, which costs far less; the widths of the ids tell where each begins.
    """
    data, offsets = text_bytes(spans)
    edges = [*range(0, len(spans), _JOINED), len(spans)]
    texts = [data[offsets[a] : offsets[b]].tobytes().decode() for a, b in zip(edges, edges[1:], strict=False)]
    encoded = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
    ends = np.concatenate([[0], np.cumsum(widths[ids])])
    first = np.searchsorted(ends, offsets)
    if ends[-1] != len(data) or (ends[first] != offsets).any():  # a tokenizer that alters the text
        return _apart(spans, tokenizer)
    return ids, np.diff(first)


def token_ids(texts: pa.Array, tokenizer, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's begin; repeated words are encoded once."""
    data, offsets = text_bytes(texts)
    start, first = _segments(data, offsets)
    distinct, codes = distinct_spans(data, start, np.append(start[1:], len(data)) if len(start) else start)
    inner = np.ones(len(start), bool)  # begins with white space and ends with another character
    filled = np.flatnonzero(np.diff(first))
    inner[first[filled]] = inner[first[filled + 1] - 1] = False
    joinable = np.zeros(len(distinct), bool)
    joinable[codes[inner]] = True
    order = np.argsort(~joinable, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    parts = [_joined(distinct.filter(pa.array(joinable)), tokenizer, widths), _apart(distinct.filter(pa.array(~joinable)), tokenizer)]
    flat, sizes = (np.concatenate(columns) for columns in zip(*parts, strict=True))
    ids, ends = gathered(flat, sizes, place[codes])
    return ids, ends[first]


def _piece_rows(tokenizer_json: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        widths = token_widths(tokenizer)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = token_ids(part["text"], tokenizer, widths)
                rows = []
                for i, (low, high) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)):
                    own = np.append(ids[low:high], np.uint32(END_ID)).astype("<u4")
                    edges = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                    rows += [
                        (i, k, a, b - a, zlib.crc32(own[a:b]))
                        for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
                    ]
                row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"].take(pa.array(row)),
                    "piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": crc,
                    "task": np.full(len(row), task, np.int32), "task_rank": rank,
                })

    return run


def _complement(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to the gap; ``left`` counts each length's pieces."""
    if left[gap]:
        return (gap,)
    there = left > 0
    for first in (0, *np.flatnonzero(there[: gap - 1])[::-1].tolist()):
        rest = gap - first
        low = np.arange(1, rest // 2 + 1)
        for a in low[there[low] & there[rest - low]].tolist():
            chosen = (first, rest - a, a) if first else (rest - a, a)
            if all(left[x] >= n for x, n in Counter(chosen).items()):
                return chosen
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """``(((length, copies), ...), sequences)``: what the sequences of one kind hold, and how many there are."""
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    plan: list[tuple[tuple[tuple[int, int], ...], int]] = []
    rest: list[tuple[int, int]] = []
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            chosen = _complement(capacity - length, left) if length < capacity else ()
            left[length] += 1
            if chosen is None:
                rest.append((length, int(left[length])))
                left[length] = 0
            else:
                held = Counter((length, *chosen))
                times = min(int(left[x]) // n for x, n in held.items())
                for x, n in held.items():
                    left[x] -= n * times
                plan.append((tuple(held.items()), times))

    open_by_gap: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = {}
    for length, count in rest:
        while count:
            gap = min((g for g, kinds in open_by_gap.items() if g >= length and kinds), default=None)
            if gap is None:
                held, bins, gap = (), -(-count // (capacity // length)), capacity
            else:
                held, bins = open_by_gap[gap].pop()
            copies = min(gap // length, count)
            used = min(bins, count // copies)
            if bins > used and held:
                open_by_gap[gap].append((held, bins - used))
            open_by_gap.setdefault(gap - copies * length, []).append(((*held, (length, copies)), used))
            count -= used * copies
    return plan + [kind for kinds in open_by_gap.values() for kind in kinds]


def _places(plan: list[tuple[tuple[tuple[int, int], ...], int]]) -> np.ndarray:
    """Rows ``(length and first rank, first sequence, offset, copies in a sequence)``, sorted."""
    rows, used, sequence = [], Counter(), 0
    for held, times in plan:
        offset = 0
        for length, copies in held:
            rows.append(((length << _RANK_BITS) + used[length], sequence, offset, copies))
            used[length] += copies * times
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(
    documents: DataFrame,
    store: Store,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Place the tokens of every text, each followed by an end id, in sequences of ``capacity`` tokens.

    Only a text with more tokens than a sequence is cut, into full pieces after a first one that
    may be shorter.  Returns a row for each piece: the id column, ``piece``, ``start`` (tokens of the text
    before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and ``offset``.
    A null or empty text is its end id alone.  Rows with the same or no id are packed independently.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = "piece int, start bigint, length bigint, ids_crc32 bigint"
    found = rows.mapInArrow(_piece_rows(tokenizer_json, capacity), with_id(rows, f"{columns}, task int, task_rank bigint"))
    pieces = store.write(found, "pieces")
    counted = store.write(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths_by_task")
    totals = counted.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most ``capacity`` rows
    places = _places(plan_sequences({r["length"]: r["n"] for r in totals}, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            key = (length << _RANK_BITS) + rank
            first, sequence, offset, copies = places[np.searchsorted(places[:, 0], key, "right") - 1].T
            kept = [batch[c] for c in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence + (key - first) // copies), pa.array(offset + (key - first) % copies * length)],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counted.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    return (
        pieces.join(shifts, ["task", "length"])
        .withColumn("rank", F.col("task_rank") + F.col("shift"))
        .drop("task", "task_rank", "shift")
        .mapInArrow(place, with_id(rows, f"{columns}, sequence_id bigint, offset bigint"))
        .withColumnRenamed("id", id_column)
    )
