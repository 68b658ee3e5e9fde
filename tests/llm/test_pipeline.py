"""The corpus pipeline, stage by stage, on documents made up for these tests."""

import os
import random

import pytest

import corpus_pipeline as pipeline

#: Columns with names that a stage might use itself or that are no plain words.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `row` string, `content-type` string, `crawl date` string, `a.b` int"


def text(seed, count):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("aeioulnrst") for _ in range(chosen.randrange(2, 9))) for _ in range(count))


def changed(words, at):
    return " ".join([*words[:at], "changed", *words[at + 1 :]])


@pytest.fixture()
def make(spark):
    def rows(texts):
        return spark.createDataFrame(
            [(i, t, "en", "s", len(t or ""), f"r{i}", "text/html", None, 1) for i, t in texts], SCHEMA)

    return rows


def result(found, docs):
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = found.collect()
    assert all(r["row"] == f"r{r['doc_id']}" and r["content-type"] == "text/html" for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_one_of_each_group_of_copies_stays(spark, make):
    docs = make([(1, "One text"), (2, "one TEXT"), (3, None), (4, ""), (5, "other"), (6, "same"), (6, "same")])
    assert set(result(pipeline.drop_exact_copies(spark, docs, ""), docs)) == {2, 4, 5, 6}
    assert pipeline.drop_exact_copies(spark, docs, "").count() == 4
    assert pipeline.drop_exact_copies(spark, docs.limit(0), "").count() == 0


def test_one_of_each_group_of_near_copies_stays(spark, make):
    long = text(1, 3000)
    docs = make([(1, long), (2, changed(long.split(), 70)), (3, text(2, 3000)), (4, None), (5, "")])
    assert set(result(pipeline.drop_near_copies(spark, docs, ""), docs)) == {1, 3, 4}


def test_repeated_passages_are_cut(spark, make):
    shared = text(3, 60)
    docs = make([(1, f"{text(4, 50)} {shared}"), (2, f"{shared} {text(5, 50)}"), (3, text(6, 80)), (4, None)])
    found = result(pipeline.cut_repeated_passages(spark, docs, ""), docs)
    assert (found[1], found[2], found[3]) == (text(4, 50), text(5, 50), text(6, 80))


def test_rejected_documents_go(spark, make, tmp_path):
    good = [(i, text(i, 80)) for i in range(100)]
    bad = [(i, " ".join(f"{w}$$$" for w in text(i, 80).split())) for i in range(100, 200)]
    docs = make([*good, *bad])
    spark.createDataFrame([(i, int(i < 100)) for i in range(200)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert set(result(pipeline.keep_good_texts(spark, docs, str(tmp_path)), docs)) == set(range(100))


def test_documents_are_packed(spark, make):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = make([(1, text(1, 3000)), (2, "short"), (3, None)])
    packed = pipeline.pack_sequences(spark, docs, "").groupBy("sequence_id").sum("length").collect()
    assert all(r[1] <= 2048 for r in packed)
    assert {r["doc_id"] for r in pipeline.pack_sequences(spark, docs, "").collect()} == {1, 2, 3}
