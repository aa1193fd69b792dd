"""The stages' decisions on a few made-up documents."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_drop_copies_passages_and_secrets(spark, tmp_path):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    plain = " ".join(f"word{i}" for i in range(40))
    other = " ".join(f"thing{i}" for i in range(40))
    rows = [(1, plain), (2, plain), (3, f"{other} {passage}"), (4, f"{other} password=abcdefghijkl1"), (5, "short"), (6, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit("en").alias("lang"), F.lit("made up").alias("source"), F.length("text").cast("long").alias("n_chars"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, docs = [], documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        kept.append(sorted(row["doc_id"] for row in docs.collect()))
    assert kept == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    hidden = docs.filter("doc_id = 4").first()
    assert hidden["text"] == f"{other} [secret]" and hidden["n_chars"] == len(hidden["text"])
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 2


def test_one_row_of_each_group_stays(spark, tmp_path):
    text, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in ("word", "thing", "name"))
    rows = [(7, text), (7, text), (None, text), (None, text), (None, other), (None, other), (3, third), (2, third), (4, "one of its own")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted((row["text"], row["doc_id"]) for row in kept) == sorted([(text, 7), (other, None), (third, 2), ("one of its own", 4)])
