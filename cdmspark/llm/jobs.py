"""Ready-made runs of the operators over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns its whole result.  Folds for held-out checks are
made by the CRC-32 of an id's text, so they are the same in every run and language.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import run_store
from ..sources.tables import read_table
from . import (
    attention, collocations, exact_duplicates, languages, packing, passages, pieces, quality, quality_rules, ranked_search, sampling,
    simhash, urls,
)
from .texts import crc_remainder

#: One fold in this many is held out from training.
FOLDS = 5

#: Curated verdicts on hosts and paths, with their subdomains.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def held_out(id_column: str, folds: int) -> Column:
    """Whether a row is in the fold that no model learns from; rows without an id are not."""
    return F.coalesce(crc_remainder(id_column, folds) == 0, F.lit(False)).alias("held_out")


def quality_model(documents: DataFrame, labels: DataFrame):
    """A quality model from the labelled documents outside the held-out fold."""
    labels = labels.select("doc_id", "quality").where(crc_remainder("doc_id", FOLDS) != 0)
    chosen = quality.training_ids(labels, "doc_id", "quality")
    return quality.fit_quality(documents.select("doc_id", "text").join(chosen, "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with whether its label could have been learnt from."""
    documents = read_table(spark, data_dir, "documents")
    model = quality_model(documents, read_table(spark, data_dir, "labels"))
    return quality.quality_scores(documents, model).select(
        "doc_id",
        held_out("doc_id", FOLDS),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of identical ones, the case of A-Z aside."""
    return exact_duplicates.exact_duplicates(
        read_table(spark, data_dir, "documents"), run_store(spark, "document-copies")
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies that it belongs to."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), run_store(spark, "document-near-copies"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, which is the one named by ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences, with as little padding as possible."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        run_store(spark, "packed-documents"),
        tokenizer_path("byte_bpe_50k.json"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document recurs in the corpus, and the digest of what is left of it."""
    kept = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), run_store(spark, "repeated-passages")
    )
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are."""
    compared = sampling.successor_comparison(read_table(spark, data_dir, "documents"))
    return compared.withColumn("edited_sha256", F.sha2("edited_text", 256)).drop("edited_text")


def language_model(documents: DataFrame) -> languages.LanguageModel:
    """A language model from documents of known language outside the held-out fold."""
    found = languages.training_texts(documents.where(crc_remainder("doc_id", FOLDS) != 0)).toArrow()
    texts = [t.encode() for t in found["text"].to_pylist()]
    return languages.fit_languages(texts, found["language"].to_pylist())


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with whether its own language could have been learnt from."""
    documents = read_table(spark, data_dir, "documents")
    found = languages.document_languages(documents, language_model(documents))
    return found.select("doc_id", held_out("doc_id", FOLDS), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), run_store(spark, "url-verdicts"), URL_RULES)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text again."""
    table = pieces.PieceTable.read(tokenizer_path("piece_bpe_32k.model"))
    documents = read_table(spark, data_dir, "documents").select(
        F.struct("doc_id", F.sha2("text", 256).alias("digest")).alias("row"), "text"
    )
    encoded = pieces.encode_texts(documents, table, "row")
    decoded = pieces.decode_ids(encoded.select(F.struct("row", "ids").alias("row"), "ids"), table, "row")
    return decoded.select(
        "row.row.doc_id",
        "row.ids",
        F.size("row.ids").alias("n_tokens"),
        F.sha2("text", 256).eqNullSafe(F.col("row.row.digest")).alias("restored"),
    )


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (crc_remainder("doc_id", 10) != 0).alias("learn")
    )
    scored = attention.corpus_scores(
        documents, run_store(spark, "model-scores"), tokenizer_path("byte_bpe_50k.tiktoken"), "learn"
    )
    return scored.withColumn("held_out", held_out("doc_id", 10))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by ranked lexical search of all documents."""
    return ranked_search.ranked_search(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), run_store(spark, "benchmark-matches")
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, the quality rules that it fails, and whether the newest policy keeps it."""
    ledger = quality_rules.rule_ledger(read_table(spark, data_dir, "documents"), run_store(spark, "rule-ledger"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_RULES)).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES[max(quality_rules.POLICIES)]).alias("kept"),
        "failures",
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of two and three words in each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), run_store(spark, "collocations"))
