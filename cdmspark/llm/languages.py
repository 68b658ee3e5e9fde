"""Language of every word, and so of texts, by a linear-chain conditional random field.

A word's features are its byte n-grams with marks at both ends, which makes prefixes and suffixes
of them, and the word itself as an entry of a hashed lexicon.  Transitions between languages are learnt
from training texts spliced together, so a text that switches languages is followed word by word.
Labels of single words come from forward-backward over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import LOWER_TABLE, slices, split_words, with_id

FEATURE_BITS = 17
NGRAMS = (1, 2, 3, 4)
#: Labelled texts that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_TEXTS = 2000
#: Prediction for a text without any letter.
UNDETERMINED = "und"
#: Text whose words are followed side by side; many texts at once make up for the steps word by word.
_SLICE_BYTES = 6 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row for each feature, a column for each language
    transitions: np.ndarray  # probability-like factors from one word's language to the next one's


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words in a row, and the number that each word has."""
    marked = [b"<" + w.translate(LOWER_TABLE) + b">" for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    length = np.fromiter(map(len, marked), np.int64, len(marked))
    word = np.repeat(np.arange(len(words)), length)
    ends = np.cumsum(length)
    left = ends[word] - np.arange(len(data))  # bytes up to the word's end
    factor = np.uint64(0x9E3779B97F4A7C15)
    features, owners = [], []
    rolling = np.zeros(len(data), np.uint64)
    for size in range(1, max(NGRAMS) + 1):
        rolling = rolling[: len(data) - size + 1] * factor + data[size - 1 :] + np.uint64(1)
        if size in NGRAMS:
            at = np.flatnonzero(left[: len(rolling)] >= size)
            features.append(rolling[at] * factor + np.uint64(size))
            owners.append(word[at])
    if len(words):  # the whole word
        place = (length[word] - left).astype(np.uint64)
        features.append(np.add.reduceat((data + np.uint64(7)) * (place * np.uint64(2) + np.uint64(1)) ** np.uint64(5), ends - length))
        owners.append(np.arange(len(words)))
    found, owner = np.concatenate(features), np.concatenate(owners)
    found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    order = np.argsort(owner, kind="stable")
    return (found >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)[order], np.bincount(owner, minlength=len(words))


def _emissions(weights: np.ndarray, features: np.ndarray, count: np.ndarray) -> np.ndarray:
    if not len(count):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[features], np.cumsum(count) - count, axis=0)


def _factors(emissions: np.ndarray) -> np.ndarray:
    return np.exp(emissions - emissions.max(axis=1, keepdims=True, initial=-np.inf)) + 1e-9


def forward_backward(
    factors: np.ndarray, transitions: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities, and the factors handed to it from the words behind.

    Text ``i`` has the words ``first[i]:first[i + 1]``.  All texts advance together, longest first.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    forward, behind = np.empty_like(factors), np.empty_like(factors)
    state = np.ones((len(start), factors.shape[1]), factors.dtype)
    for t, n in enumerate(active.tolist()):
        at = start[:n] + t
        state = (state[:n] @ transitions if t else state[:n]) * factors[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((len(start), factors.shape[1]), factors.dtype)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        behind[at] = state[:n]
        moved = (factors[at] * state[:n]) @ transitions.T
        state[:n] = moved / moved.sum(axis=1, keepdims=True)
    joint = forward * behind
    return joint / joint.sum(axis=1, keepdims=True), behind


def fit_languages(
    texts: list[bytes], languages: list[str], sequences: int = 3000, words: int = 40, steps: int = 40
) -> LanguageModel:
    """Maximise the likelihood of spliced training texts by gradient steps of adaptive size."""
    names, label = np.unique(np.array(languages, object).astype(str), return_inverse=True)
    split = [(t.split(), y) for t, y in zip(texts, label.tolist(), strict=True)]
    split = [(w, y) for w, y in split if w]
    random = np.random.default_rng(0)
    by_label = [[w for w, y in split if y == k] for k in range(len(names))]
    by_label = [(k, group) for k, group in enumerate(by_label) if group]
    chosen, truth = [], []
    for _ in range(sequences if by_label else 0):
        line, marks = [], []
        while len(line) < words:
            k, group = by_label[random.integers(len(by_label))]
            source = group[random.integers(len(group))]
            at, size = random.integers(len(source)), random.integers(5, words)
            line += source[at : at + size]
            marks += [k] * len(source[at : at + size])
        chosen += line[:words]
        truth += marks[:words]

    weights = np.zeros((1 << FEATURE_BITS, len(names)))
    moves = np.zeros((len(names), len(names)))
    if len(names) < 2 or not chosen:
        return LanguageModel(names.tolist(), weights.astype(np.float32), np.exp(moves).astype(np.float32))
    distinct = {w: i for i, w in enumerate(dict.fromkeys(chosen))}
    codes, truth = np.array([distinct[w] for w in chosen]), np.array(truth)
    features, count = word_features(list(distinct))
    first = np.arange(0, len(codes) + 1, words)
    follows = np.arange(len(codes)) % words > 0
    before, after = np.flatnonzero(follows) - 1, np.flatnonzero(follows)
    seen = np.zeros_like(moves)
    np.add.at(seen, (truth[before], truth[after]), 1)
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps):
        factors, transitions = _factors(_emissions(weights, features, count))[codes], np.exp(moves)
        chance, behind = forward_backward(factors, transitions, first)
        surplus = chance.copy()
        surplus[np.arange(len(codes)), truth] -= 1
        # The forward factor of a word is its probability without what stands behind it.
        ahead = chance / behind
        ahead /= ahead.sum(axis=1, keepdims=True)
        pair = ahead[before][:, :, None] * transitions * (factors[after] * behind[after])[:, None, :]
        slope = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0) - seen
        move_squares += slope**2
        moves -= 0.5 * slope / np.sqrt(move_squares)
        by_word = np.stack([np.bincount(codes, s, len(distinct)) for s in surplus.T], axis=1)
        spread = np.repeat(by_word, count, axis=0)
        slope = np.stack([np.bincount(features, s, len(weights)) for s in spread.T], axis=1) + 0.01 * weights
        squares += slope**2
        weights -= 0.1 * slope / np.sqrt(squares)
    return LanguageModel(names.tolist(), weights.astype(np.float32), np.exp(moves).astype(np.float32))


def training_texts(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    limit: int = TRAINING_TEXTS,
) -> DataFrame:
    """At most ``limit`` texts with a known language, spread evenly by a hash of their ids."""
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")
    )
    return rows.dropna().orderBy(F.xxhash64("id"), "id").limit(limit).select("text", "language")


def _has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or any(map(str.isalpha, text.decode()))


def word_languages(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each language for every word of all texts, and each text's first word."""
    words = split_words(texts)
    distinct, codes = words.distinct()
    factors = _factors(_emissions(model.weights, *word_features(distinct.to_pylist()))).astype(np.float32)
    return forward_backward(factors[codes], model.transitions, words.first)[0], words.first


def document_languages(
    documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The language that most words of a text are in, and their share.

    Returns the id column, ``lang_pred``, ``score`` (0 to 1) and ``shares``, the expected share of words in
    every language of the model.  A text that is null or has no letter is ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                chance, first = word_languages(part["text"], model)
                total = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0, dtype=np.float64)])
                shares = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
                known = [bool(model.languages) and _has_letter(t or b"") for t in part["text"].cast(pa.binary()).to_pylist()]
                best = shares.argmax(axis=1) if model.languages else []
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"],
                    "lang_pred": [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                    if model.languages else [UNDETERMINED] * part.num_rows,
                    "score": np.clip(shares.max(axis=1, initial=0), 0, 1) * np.array(known, float),
                    "shares": pa.array([dict(zip(model.languages, s, strict=True)) for s in shares.tolist()],
                                       pa.map_(pa.string(), pa.float64())),
                })

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, with_id(rows, "lang_pred string, score double, shares map<string,double>")).withColumnRenamed("id", id_column)
