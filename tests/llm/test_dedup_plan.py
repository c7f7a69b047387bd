"""Exact deduplication moves few texts, whatever the ids are."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.llm import exact_duplicates


def test_only_texts_that_may_repeat_are_shuffled(spark, monkeypatch, tmp_path):
    rows = [(i, f"text {i}") for i in range(200)] + [(500, "text 7"), (500, "text 7"), (None, "text 8"), (None, "alone"), (None, None), (501, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    plans = {}
    stage = exact_duplicates.materialize

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stage(df, name)

    monkeypatch.setattr(exact_duplicates, "materialize", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        settings = {(r["key"], r["value"]) for r in spark.sql("SET").collect()}
        groups = exact_duplicates.duplicate_groups(spark.read.parquet(f"{tmp_path}/docs"))
        found = sorted((r["doc_id"] or -1, r["keep_id"] or -1, r["group_size"], r["kept"]) for r in groups.where("group_size > 1 OR doc_id IS NULL").collect())
        assert {(r["key"], r["value"]) for r in spark.sql("SET").collect()} == settings
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "might_contain" in plans["dedup-texts"]
    assert found == [(-1, -1, 1, True), (-1, 8, 2, False), (-1, 501, 2, False), (7, 500, 3, False), (8, 8, 2, True),
                     (500, 500, 3, True), (500, 500, 3, True), (501, 501, 2, True)]
    assert groups.where(F.col("group_size") == 1).count() == 199
