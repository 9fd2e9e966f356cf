"""Stages of the corpus pipeline on small built tables."""

import hashlib

import pytest

import corpus_pipeline
from sluice.llm import bpe

TEXTS = [(1, "a plain text"), (2, "another one"), (3, "long " * 5_000), (4, None)]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string")


def ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(3, 1)], [(3, 0)]])
def test_without_two_classes_every_document_stays(spark, docs, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert ids(corpus_pipeline.keep_good(spark, docs, str(tmp_path))) == [1, 2, 3, 4]


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    texts = [(1, "yes, it is plain"), (2, f"Look: {passage}, yes"), (3, passage[:-4])]
    items = [(1, "Yes"), (2, passage[:-4]), (3, passage)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == [1, 3]


WORDS = [f"w{i}" for i in range(300)]


def test_repeated_rows_and_ids(spark, tmp_path):
    near = [*WORDS[:290], *"abcdefghij"]
    rows = [(1, "same text"), (1, "same text"), (1, "other text"), (2, " ".join(WORDS)), (2, " ".join(near)), (2, "third text"), (None, "same  text")]
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    once = corpus_pipeline.drop_copies(spark, spark.read.parquet(path), str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in once.collect()) == sorted({*rows[:-1]})
    once.write.parquet(f"{tmp_path}/once")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{tmp_path}/once"), str(tmp_path))
    texts = {r.text for r in kept.collect()}
    assert kept.count() == 4 and {"same text", "other text", "third text"} < texts
    spark.createDataFrame([(1, " ".join(WORDS[5:20]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, spark.read.parquet(f"{tmp_path}/once"), str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == ["other text", "same text", "third text"]


def test_tokens_decode(spark, docs, tmp_path):
    found = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    assert all(r.n_tokens == len(r.token_ids) for r in found)
    assert len({r.decoded_sha256 for r in found}) == len(TEXTS)
    vocabulary = bpe.vocabulary(spark)
    again = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    digests = {r.doc_id: hashlib.sha256(r.decoded.encode()).hexdigest() for r in again}
    assert digests == {r.doc_id: r.decoded_sha256 for r in found}
