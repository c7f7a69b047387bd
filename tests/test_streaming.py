"""Streaming jobs give the same final result as their batch forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import catalog, records
from shelfmark.plans import publishing, runs
from shelfmark.sources import manifests
from shelfmark.sources.tables import read_table
from shelfmark.streaming import intake_stream, manifest_upserts, package_owners


def canonical(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_manifest_upserts_equal_batch_merge(spark, sf01):
    streamed = manifest_upserts.stream_manifest_upserts(spark, sf01)
    batch = publishing.merge_datasets(spark, sf01)
    assert canonical(streamed) == canonical(batch.select(*streamed.columns))


def test_streamed_manifests_are_parsed_once(spark):
    docs = spark.range(2).selectExpr("id AS manifest_id", """concat('{"p', id, '": [{"upload": "/a/f.txt"}]}') AS body""")
    rows = catalog.package_rows(manifests.parse_bodies(docs))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert rows.count() == 2


def test_small_files_share_a_micro_batch(spark, tmp_path):
    # Made-up manifests, one in each of four files.
    rows = spark.range(4).selectExpr("id AS manifest_id", """concat('{"p', id, '": []}') AS body""")
    rows.repartitionByRange(4, "manifest_id").write.parquet(str(tmp_path / "manifest_docs.parquet"))
    spark.createDataFrame([], "name string, title string, notes string, owner_org string, type string, "
                              "extras array<struct<key: string, value: string>>").write.parquet(str(tmp_path / "portal_datasets.parquet"))
    merged = manifest_upserts.stream_manifest_upserts(spark, str(tmp_path), str(tmp_path / "state"))
    assert sorted(r["name"] for r in merged.collect()) == ["p0", "p1", "p2", "p3"]
    assert len(list((tmp_path / "state" / "changes").glob("batch=*"))) == 1


def test_intake_stream_equals_batch_run(spark, sf001):
    streamed = intake_stream.catalog_stream_intake(spark, sf001)
    batch = runs.catalog_sources(spark, sf001)
    key = lambda df: sorted((r["package_id"], r["entry_order"] or [], r["record"] and r["record"]["upload"])
                            for r in df.collect())
    assert key(streamed) == key(batch)


def test_small_intake_files_are_catalogued_together(spark, sf001, tmp_path):
    # Made-up intake: one text file in each of three table files.
    rows = spark.range(3).selectExpr("concat('/a/f', id, '.txt') AS source_path", "5L AS length", "CAST('words' AS binary) AS content")
    rows.repartitionByRange(3, "source_path").write.parquet(str(tmp_path / "source_files.parquet"))
    read_table(spark, sf001, "language_samples").write.parquet(str(tmp_path / "language_samples.parquet"))
    got = intake_stream.catalog_stream_intake(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(r["package_id"] for r in got.collect()) == ["f0", "f1", "f2"]
    assert len(list((tmp_path / "out" / "batches").glob("batch=*"))) == 1


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_later_sources_take_packages_over(spark, tmp_path, order):
    # Made-up intake: three sources of package p, one of them without records, and one of package q.
    batches = [["/a/p.zip", "/a/q.zip"], ["/b/p.zip"], ["/c/p.zip"]]
    full = spark.createDataFrame(
        [(s, [i], f"{s}!/{i}") for group in batches for s in group for i in range(2) if s != "/c/p.zip" or order[0] == 0],
        "source_path string, entry_order array<int>, upload string")
    full = full.selectExpr("*", "'x' AS package_id", *[f"CAST(NULL AS string) AS {c}" for c in ("name", "description", "format", "mimetype")],
                           *[f"CAST(NULL AS timestamp) AS {c}" for c in ("created", "last_modified")], "map('k', 'v') AS extras")
    every = spark.createDataFrame([(s, s[3]) for group in batches for s in group], "source_path string, package_id string")
    out = str(tmp_path)
    for number, which in enumerate(order):
        mine = F.col("source_path").isin(batches[which])
        full.where(mine).write.parquet(f"{out}/batches/batch={number}/resources")
        every.where(mine).write.parquet(f"{out}/batches/batch={number}/summary")
        package_owners.publish_owners(spark, out)  # resumes where the last call ended
    key = lambda df: sorted((r["package_id"], r["entry_order"] or [], r["record"] and r["record"]["upload"]) for r in df.collect())
    assert key(package_owners.published_records(spark, out)) == key(records.manifest_records(every, full))
    changes = spark.read.parquet(f"{out}/owners/changes").where("package_id = 'p'").orderBy("batch").collect()
    assert [r["replaces"] for r in changes] == [None, *[r["source_path"] for r in changes[:-1]]]
