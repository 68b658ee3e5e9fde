"""Whole columns of text at once: slices of bounded size, and words as numpy and Arrow arrays.

A word is a longest run of bytes other than the six ASCII white-space characters.  UTF-8 never uses
those bytes inside another character, so texts are split without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that one step of a vectorised operator handles; a longer text is a step of its own.
SLICE_BYTES = 4 << 20
#: The same for operators that keep many numbers for each word, so that a task's memory stays small.
SMALL_SLICE_BYTES = 1 << 20

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_TABLE = bytes.maketrans(UPPER, UPPER.lower())
_LOWER = np.frombuffer(LOWER_TABLE, np.uint8)
#: 0 for ASCII white space, 1 for all other bytes.
_WORD_KINDS = 1 - np.isin(np.arange(256), [9, 10, 11, 12, 13, 32]).astype(np.int8)


def with_id(rows: DataFrame, columns: str) -> T.StructType:
    """The schema of ``rows.id``, whatever its type and the names within, and further columns, given as DDL."""
    return T.StructType([rows.schema["id"], *T.StructType.fromDDL(columns).fields])


def crc_remainder(id_column: str, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``: a stable split into folds."""
    return F.crc32(F.col(id_column).cast("string")) % modulus


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive row ranges of about ``max_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    step = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(step)) + 1), batch.num_rows]
    for low, high in zip(edges, edges[1:], strict=False):
        if high > low:
            yield batch.slice(low, high - low)


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of batches sorted by ``key``, cut anew so that rows of one key stay together.

    A table may hold several keys; see :func:`single_keys`.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if waiting and (last or waiting[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def single_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of batches sorted by ``key``, one table for each key."""
    for table in whole_keys(batches, key):
        edges = [0, *(np.flatnonzero(np.diff(table[key].to_numpy())) + 1).tolist(), table.num_rows]
        for low, high in zip(edges, edges[1:], strict=False):
            yield table.slice(low, high - low)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text begins (with the end as last entry)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(starts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


@dataclass
class Words:
    """Words of many texts: word ``k`` is ``data[start[k]:end[k]]``; text ``i`` has ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words (binary), and for each word its place among them."""
        return distinct_spans(self.data, self.start, self.end)


def split_runs(texts: pa.Array, kinds: np.ndarray) -> Words:
    """The longest runs of bytes of one kind in every text; ``kinds`` gives each byte's kind, 0 for none."""
    data, offsets = text_bytes(texts)
    kind = kinds[data]
    begins = kind > 0
    ends = begins.copy()
    change = kind[1:] != kind[:-1]
    begins[1:] &= change
    ends[:-1] &= change
    filled = np.flatnonzero(np.diff(offsets))
    begins[offsets[filled]] = kind[offsets[filled]] > 0
    ends[offsets[filled + 1] - 1] = kind[offsets[filled + 1] - 1] > 0
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text; with ``lower``, A-Z become a-z first."""
    words = split_runs(texts, _WORD_KINDS)
    if lower:
        words.data = _LOWER[words.data]
    return words


def distinct_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct byte spans in order of first sight, and each span's place among them.

    Spans are in ascending order and do not overlap.
    """
    if not len(start):
        return pa.array([], pa.large_binary()), np.zeros(0, np.int32)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    edges[end] -= 1
    covered = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    spans = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[covered])]
    )
    encoded = spans.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's words; 0 for a text without words."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def gathered(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of varying size, looked up by code and put in a row; and where each begins, with the end last.

    Row ``i`` of the table is ``sizes[i]`` entries of ``flat``.
    """
    count = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], count)
    return flat[place], ends
