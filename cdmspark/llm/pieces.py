"""SentencePiece encoding and decoding with a byte-pair model, for whole columns of text.

Distinct words, marked with the space before them, are sorted, which is the order of a depth-first
walk through their trie.  The forward pass keeps, for every prefix, the last piece of the prefix's encoding; a word takes over
that state for all letters it shares with the word before and goes on from there.

The forward state replaces sums of scores because byte-pair encodings follow the order of merges, not
the best sum: a piece may follow another exactly if the two, joined, are encoded as these two again, and
for every prefix there is one such chain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import distinct_spans, gathered, slices, text_bytes, with_id

MARK = "▁"
#: Texts that are decoded together.
_DECODED = 500
#: Words whose encodings are remembered from one slice of text to the next, about.
_WORDS = 1 << 17
#: Remembered pairs of pieces; beyond that, memory starts afresh.
_PAIRS = 1 << 18


@dataclass
class PieceTable:
    """Pieces by id, and those that merges can form, each with its rank (lower merges first)."""

    pieces: list[str]
    ranks: dict[str, tuple[float, int]]
    byte_ids: list[int]

    @classmethod
    def read(cls, model_file: str) -> PieceTable:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
        ranks = {p: (-model.get_score(i), i) for i, (p, s) in enumerate(zip(pieces, special, strict=True)) if not s}
        return cls(pieces, ranks, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class WordEncoder:
    """Encodes marked words; remembers which pairs of pieces may follow each other."""

    def __init__(self, table: PieceTable):
        self.table, self.ranks = table, table.ranks
        self.longest = max(map(len, table.ranks), default=1)
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, list[int]] = {}

    def merged(self, text: str) -> list[str]:
        """The encoding by its definition: join the neighbours with the best rank until none can be joined."""
        parts = list(text)
        while True:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ranks]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether ``right`` may stand after ``left``, or first in a word if that is empty; remembered."""
        fits = self.follows[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return fits

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; cheapest when the words are sorted."""
        if len(self.follows) > _PAIRS:
            self.follows.clear()
        if len(self.known) > _WORDS:
            self.known.clear()
        ranks, follows, encoded = self.ranks, self.follows, []
        before, last = "", [""]  # last[i]: the last piece of the encoding of the first i letters
        for word in words:
            if (ids := self.known.get(word)) is not None:
                encoded.append(ids)
                continue
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # One start fits.  Mostly the letter extends the last piece or is a piece itself, so these come first.
                likely = end - 1 - len(last[-1]), end - 1
                for start in chain(likely, range(max(end - self.longest, 0), end - 1)):
                    piece = word[start:end]
                    fits = follows.get((last[start], piece))
                    if fits is None and (start == end - 1 or piece in ranks):
                        fits = self._may_follow(last[start], piece)
                    if fits:
                        last.append(piece)
                        break
            before, at, ids = word, len(word), []
            while at:
                piece = last[at]
                if (rank := ranks.get(piece)) is not None:
                    ids.append(rank[1])
                else:  # a letter that the model lacks
                    ids += [self.table.byte_ids[b] for b in reversed(piece.encode())]
                at -= len(piece)
            self.known[word] = ids[::-1]
            encoded.append(self.known[word])
        return encoded


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at spaces after other characters, and around line feeds, which no piece contains."""
    start = np.zeros(len(data), bool)
    space, feed = data == 32, data == 10
    marked = np.zeros(len(data), bool)  # the last byte of a mark that stands in the text itself
    marked[2:] = (data[2:] == 0x81) & (data[1:-1] == 0x96) & (data[:-2] == 0xE2)
    start[1:] = space[1:] & ~space[:-1] & ~marked[:-1] | feed[1:] | feed[:-1]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


def encode_texts(
    documents: DataFrame, table: PieceTable, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``ids`` of every text, as the SentencePiece library gives them, with the id column.

    For byte-pair models with byte fallback that add a space in front and normalise nothing else.
    A null text has null ids, an empty one none.
    """
    if any("\n" in p for p in table.ranks) or any(MARK in p.lstrip(MARK) for p in table.ranks):
        raise ValueError("pieces reach over words or lines; this encoder needs a model where they do not")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(table)
        for batch in batches:
            for part in slices(batch, "text"):
                known = part["text"].is_valid()
                texts = [b" " + t if t else b"" for t in part["text"].cast(pa.binary()).to_pylist()]
                data, offsets = text_bytes(pa.array(texts, pa.large_binary()))
                start = _word_starts(data, offsets)
                distinct, codes = distinct_spans(data, start, np.append(start[1:], len(data)) if len(start) else start)
                words = [w.decode().replace(" ", MARK) for w in distinct.to_pylist()]
                order = sorted(range(len(words)), key=words.__getitem__)
                encoded: list[list[int]] = [[]] * len(words)
                for i, ids in zip(order, encoder.encode([words[i] for i in order]), strict=True):
                    encoded[i] = ids
                sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
                flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))
                ids, ends = gathered(flat, sizes, codes)
                bounds = ends[np.searchsorted(start, offsets)].astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids), mask=pc.invert(known))
                yield pa.RecordBatch.from_arrays([part["id"], found], ["id", "ids"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, with_id(rows, "ids array<int>")).withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, table: PieceTable, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``text`` of every list of ids, with the id column; null for null.  Bytes that are no text become U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = [
            bytes([int(p[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", p) else p.replace(MARK, " ").encode()
            for p in table.pieces
        ]
        sizes = np.fromiter(map(len, spelt), np.int64, len(spelt))
        letters = np.frombuffer(b"".join(spelt), np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, _DECODED):
                part = batch.slice(at, _DECODED)
                flat = part["ids"].flatten().to_numpy()
                data, ends = gathered(letters, sizes, flat)
                count = pc.fill_null(pc.list_value_length(part["ids"]), 0).to_numpy()
                bounds = ends[np.concatenate([[0], np.cumsum(count)])].tolist()
                whole, known = data.tobytes(), part["ids"].is_valid().to_pylist()
                texts = [
                    whole[low:high].removeprefix(b" ").decode(errors="replace") if there else None
                    for low, high, there in zip(bounds, bounds[1:], known, strict=False)
                ]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(run, with_id(rows, "text string")).withColumnRenamed("id", id_column)
