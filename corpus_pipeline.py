"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.  ``run``
writes the result of each stage as Parquet and reads it back for the next one, so a lost executor
repeats one stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmspark.llm import exact_duplicates, jobs, packing, passages, quality, simhash
from cdmspark.sources.store import run_store
from cdmspark.sources.tables import read_table

#: Near duplicates: words of a shingle, and bits by which linked fingerprints differ at most.
SHINGLE_WORDS, MAX_BITS = 4, 4


def _columns(docs: DataFrame) -> list[Column]:
    """All columns, whatever their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]


def _identity(docs: DataFrame) -> Column:
    """Tells rows apart also where they share an id or have none; ordered by id."""
    return F.struct("doc_id", F.xxhash64(*_columns(docs)).alias("content"))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose identity is in ``kept.row``; of fully identical rows, one."""
    kept = kept.groupBy("row").agg(F.count("*").alias("times"))
    there = docs.select(F.struct("*").alias("document"), _identity(docs).alias("found"))
    same = F.col("found").eqNullSafe(F.col("row"))
    once = there.join(kept, same, "left_semi").select("document.*")
    repeated = kept.where("times > 1")
    if repeated.isEmpty():
        return once
    single = there.join(kept.where("times = 1"), same, "left_semi").select("document.*")
    return single.union(there.join(repeated, same, "left_semi").select("document.*").distinct())


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = quality.quality_scores(docs.select(F.struct("*").alias("row"), "text"), model, "row")
    return scored.where(F.col("score") >= quality.THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, the case of A-Z aside, keep the one with the largest id."""
    found = exact_duplicates.exact_duplicates(
        docs.select(_identity(docs).alias("row"), "text"), run_store(spark, "pipeline-copies"), "row"
    )
    return _only(docs, found.where("kept").select("row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    found = simhash.simhash_groups(
        docs.select(_identity(docs).alias("row"), "text"),
        run_store(spark, "pipeline-near-copies"),
        "row",
        words_per_shingle=SHINGLE_WORDS,
        max_bits=MAX_BITS,
    )
    return _only(docs, found.where("row = component_id").select("row"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that occur more than once; ``n_chars`` follows the text that is left."""
    others = [column for column, name in zip(_columns(docs), docs.columns, strict=True) if name != "text"]
    found = passages.remove_repeated_passages(
        docs.select(F.struct(*others).alias("row"), "text"), run_store(spark, "pipeline-passages"), "row", rejoin_all=False
    )
    cut = found.select("row.*", F.col("kept_text").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
    return cut.select(*_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_documents(docs, run_store(spark, "pipeline-packing"), jobs.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    store = run_store(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store.write(stage(spark, docs, data_dir), f"stage_{number}")
    return docs
