"""Ranked lexical search of a whole corpus for a set of queries.

A term is a longest run of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased.  The
corpus is read once for its counts and for an index of the terms that the queries use; the index is then
searched in segments of bounded size, wherever Spark has placed them.

Within a segment each query takes its terms one at a time, the rarest first, and adds up partial scores.  A
document gets such an accumulator only while the bounds of the terms still to come could lift it above the
k-th best partial score; from then on, the remaining terms update the accumulators that exist.  A task
carries the best scores of its earlier segments on, so later segments need ever fewer accumulators.

All scores are integers, so results do not depend on how the corpus is divided.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import Store
from .texts import LOWER_TABLE, slices, split_runs

#: Bytes of query text that are searched at once, so that what every task holds stays small.
QUERY_BYTES = 4 << 20
#: Terms of documents that are searched at once.
SEGMENT_TERMS = 1 << 20
#: How strongly a document's length, against the mean, weakens its term frequencies, in percent.
LENGTH_PERCENT = 90

_BYTES = np.arange(256)
_KINDS = ((_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))).astype(np.int8)
_LOWER = np.frombuffer(LOWER_TABLE, np.uint8)


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms (binary), the place of every occurrence among them, and each text's first occurrence."""
    runs = split_runs(texts, _KINDS)
    runs.data = _LOWER[runs.data]
    distinct, codes = runs.distinct()
    return distinct, codes, runs.first


def _query_blocks(queries: DataFrame, query_bytes: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Queries as ``(id, distinct terms)``, in blocks of about ``query_bytes`` of text."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        distinct, _, _ = terms_of(pa.array([row["text"]], pa.string()))
        block.append((row["id"], distinct.to_pylist()))
        size += len(row["text"].encode())
        if size >= query_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _term_index(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``id, n_terms, terms, counts`` of every document with a term; ``terms`` are places in the vocabulary."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.large_binary())
        for batch in batches:
            for part in slices(batch, "text"):
                distinct, codes, first = terms_of(part["text"])
                place = pc.fill_null(pc.index_in(distinct, known), -1).to_numpy().astype(np.int64)[codes]
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                found = place >= 0
                keys, counts = np.unique(text[found] * len(vocabulary) + place[found], return_counts=True)
                edges = np.searchsorted(keys, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
                rows = pa.RecordBatch.from_pydict({
                    "id": part["id"],
                    "n_terms": pa.array(np.diff(first), pa.int64()),
                    "terms": pa.ListArray.from_arrays(edges, pa.array(keys % len(vocabulary), pa.int32())),
                    "counts": pa.ListArray.from_arrays(edges, pa.array(counts, pa.int32())),
                })
                yield rows.filter(pc.greater(rows["n_terms"], 0))

    fields = [("n_terms", T.LongType()), ("terms", T.ArrayType(T.IntegerType())), ("counts", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([documents.schema["id"], *[T.StructField(name, kind) for name, kind in fields]])
    return documents.select("id", "text").mapInArrow(index, schema)


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th highest of the scores, 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def search_segment(
    postings: list[tuple[np.ndarray, np.ndarray]], size: int, best: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that may be among the k best for a query, and their exact scores.

    ``postings`` has the documents (distinct places below ``size``) and score shares of each of the query's terms, rarest
    first; ``best`` the highest scores that are known from elsewhere.  Documents left out score below the k-th best.
    """
    bounds = [int(share.max()) if len(share) else 0 for _, share in postings]
    remaining = sum(bounds)
    scores = np.zeros(size, np.int64)
    survivors = None
    for (documents, share), bound in zip(postings, bounds, strict=True):
        if survivors is None and remaining < _kth(np.concatenate([best, scores[scores > 0]]), k):
            survivors = scores > 0
        if survivors is not None:
            has = survivors[documents]
            documents, share = documents[has], share[has]
        scores[documents] += share
        remaining -= bound
    found = np.flatnonzero(scores)
    return found, scores[found]


def _segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive row ranges of about ``SEGMENT_TERMS`` terms each."""
    step = np.cumsum(pc.list_value_length(batch["terms"]).to_numpy(), dtype=np.int64) // SEGMENT_TERMS
    edges = [0, *(np.flatnonzero(np.diff(step)) + 1), batch.num_rows]
    for low, high in zip(edges, edges[1:], strict=False):
        if high > low:
            yield batch.slice(low, high - low)


def _first(ids: pa.Array, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; equal ones by ascending id."""
    if len(scores) <= k:
        return np.arange(len(scores))
    table = pa.table({"id": ids, "score": scores})
    return pc.sort_indices(table, sort_keys=[("score", "descending"), ("id", "ascending")])[:k].to_numpy()


def _best_of_segments(queries: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, k: int):
    """A function for Arrow batches of the index; it yields each segment's candidates for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64) for _ in queries]
        for batch in (part for whole in batches for part in _segments(whole)):
            terms, counts = batch["terms"], batch["counts"].flatten().to_numpy().astype(np.int64)
            document = np.repeat(np.arange(batch.num_rows), pc.list_value_length(terms).to_numpy())
            terms = terms.flatten().to_numpy()
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch["n_terms"].to_numpy() * n_documents // n_terms
            share = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[document]))
            order = np.argsort(terms, kind="stable")
            edges = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            document, share = document[order], share[order]
            places, scores, asked = [], [], []
            for number, query in enumerate(queries):
                postings = [(document[edges[t] : edges[t + 1]], share[edges[t] : edges[t + 1]]) for t in query]
                found, total = search_segment(postings, batch.num_rows, best[number], k)
                enough = total >= _kth(np.concatenate([best[number], total]), k)
                found, total = found[enough], total[enough]
                first = _first(batch["id"].take(pa.array(found)), total, k)
                found, total = found[first], total[first]
                best[number] = np.sort(np.concatenate([best[number], total]))[-k:]
                places.append(found)
                scores.append(total)
                asked.append(np.full(len(found), number))
            yield pa.RecordBatch.from_pydict({
                "query": pa.array(np.concatenate(asked), pa.int32()),
                "id": batch["id"].take(pa.array(np.concatenate(places))),
                "score": pa.array(np.concatenate(scores), pa.int64()),
            })

    return search


def ranked_search(
    documents: DataFrame,
    queries: DataFrame,
    store: Store,
    k: int = 10,
    id_column: str = "doc_id",
    query_id_column: str = "item_id",
    text_column: str = "text",
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query id, ``rank``, document id, ``score``.

    A term that ``df`` of the ``N`` documents with any term hold weighs floor(1000 ln((2N + 2) / (2 df + 1))).  A document's
    score sums, over the query's distinct terms, the weight times tf / (tf + length factor) in integer arithmetic.  Equal
    scores rank by ascending document id, missing ids last.

    Queries are read in blocks of about ``query_bytes`` of text, each searched against all documents.  A null text is empty;
    an empty query or corpus has no results.  Rows that share a query id are separate queries, identical rows are one.
    """
    asked = queries.select(F.col(query_id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null").distinct()
    corpus = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([
        T.StructField(query_id_column, asked.schema["id"].dataType), T.StructField("rank", T.IntegerType()),
        T.StructField(id_column, corpus.schema["id"].dataType), T.StructField("score", T.LongType()),
    ])
    results = documents.sparkSession.createDataFrame([], schema)
    for number, block in enumerate(_query_blocks(asked, query_bytes), 1):
        found = _search_block(corpus, block, store, k, f"block_{number}", asked.schema["id"].dataType)
        results = results.unionByName(found.withColumnsRenamed({"asked": query_id_column, "id": id_column}))
    return results


def _search_block(
    corpus: DataFrame, block: list[tuple[object, list[bytes]]], store: Store, k: int, name: str, query_id_type: T.DataType
) -> DataFrame:
    vocabulary = sorted({term for _, terms in block for term in terms})
    index = store.write(_term_index(corpus, vocabulary), name, "index")
    n_documents, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    places = {term: place for place, term in enumerate(vocabulary)}
    queries = [np.array(sorted((places[t] for t in terms), key=lambda t: holding[t]), np.int64) for _, terms in block]
    found = index.mapInArrow(
        _best_of_segments(queries, weights, n_documents, n_terms, k),
        T.StructType([T.StructField("query", T.IntegerType()), index.schema["id"], T.StructField("score", T.LongType())]),
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = corpus.sparkSession.createDataFrame(
        [(number, query_id) for number, (query_id, _) in enumerate(block)],
        T.StructType([T.StructField("query", T.IntegerType()), T.StructField("asked", query_id_type)]),
    )
    return ranked.join(ids, "query").select("asked", "rank", "id", "score")
