"""Training samples hold every class that has a text, however long its texts are."""

from pyspark.sql import functions as F

from sluice.llm import language, samples

LONG = "wetter " * 5_000


def test_classes_of_long_texts_are_sampled(spark):
    docs = spark.createDataFrame([(1, "short"), (2, LONG), (3, ""), (4, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, None)], "doc_id long, toxic int")
    assert samples.labelled_texts(docs, labels, "toxic", 10) == (["short", LONG], [0, 1], {0: 1.0, 1: 1.0})


def test_empty_texts_do_not_crowd_out_others(spark):
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, "only").otherwise("").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert samples.labelled_texts(docs, labels, "toxic", 1) == (["only"], [1], {1: 1.0})


def test_characters_of_a_class_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(samples, "CHARS_PER_CLASS", 1_000)
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.when(F.col("id") == 0, 5_000).otherwise(300)).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") == 0).cast("int").alias("toxic"))
    texts, found, weights = samples.labelled_texts(docs, labels, "toxic", 1_000)
    assert sorted(map(len, texts)) == [300] * 4 + [5_000]
    assert found.count(1) == 1 and weights == {0: 99 / 4, 1: 1.0}


def test_a_language_of_long_texts_is_learned(spark):
    rows = [(1, "en", "the weather is nice"), (2, "de", LONG), (3, None, "wetter")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, lang string, text string"), F.lit(True))
    assert model.languages == ["de", "en"] and model.predict("wetter")[0] == "de"
