"""Catalogue merges: publishing scenarios and idempotence; manifests here are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import catalog
from shelfmark.sources import manifests

EMPTY_ORGS = "name string, title string, state string, created_at timestamp"
EMPTY_DATASETS = ("name string, title string, notes string, owner_org string, type string, "
                  "extras array<struct<key:string,value:string>>, metadata_modified timestamp")
EMPTY_RESOURCES = ("resource_id bigint, dataset string, name string, format string, mimetype string, locator string, "
                   "size bigint, content binary, last_modified timestamp")


def docs(spark, *bodies):
    return spark.createDataFrame([(i + 1, json.dumps(b)) for i, b in enumerate(bodies)],
                                 "manifest_id bigint, body string")


@pytest.fixture(scope="module")
def records(spark):
    first = {"data.v1": [{"upload": "/in/data.v1.zip!/report.pdf", "format": "PDF"},
                         {"upload": "/in/data.v1.zip!/report.docx", "format": "DOCX"}],
             "empty": []}
    second = {"data.v2": [{"upload": "/in/data.v2.zip!/a.txt", "format": "TXT"}]}
    return manifests.well_formed_records(docs(spark, first, second))


def test_slug_collisions_between_packages(spark, records):
    orgs = {r["name"]: r for r in catalog.merge_organizations(spark.createDataFrame([], EMPTY_ORGS), records).collect()}
    assert orgs["data"]["title"] == "data.v1" and orgs["data"]["action"] == "inserted"
    assert orgs["empty"]["state"] == "active"
    datasets = {r["name"]: r for r in catalog.merge_datasets(
        spark.createDataFrame([], EMPTY_DATASETS), catalog.datasets_per_package(records)).collect()}
    assert datasets["data"]["title"] == "data.v2" and datasets["data"]["collisions"] == 2
    assert [(e["key"], e["value"]) for e in datasets["data"]["extras"]] == [("resource_formats", "TXT"),
                                                                            ("resource_count", "1")]
    assert [(e["key"], e["value"]) for e in datasets["empty"]["extras"]] == [("resource_count", "0")]


def test_file_names_with_one_slug_publish_once(spark, records):
    per_package = {r["package_id"]: r for r in catalog.datasets_per_package(records).collect()}
    assert per_package["data.v1"]["resource_count"] == "2"
    assert per_package["data.v1"]["resource_formats"] == "DOCX,PDF"
    winners = catalog.resource_winners(catalog.incoming_resources(records)).collect()
    report = [r for r in winners if r["name"] == "report"]
    assert len(report) == 1 and report[0]["format"] == "DOCX" and report[0]["collisions"] == 2


def merged_snapshot(spark, records, organizations, datasets, resources):
    orgs = catalog.merge_organizations(organizations, records).drop("action")
    dss = catalog.merge_datasets(datasets, catalog.datasets_per_package(records)).drop("action", "collisions")
    winners = catalog.resource_winners(catalog.incoming_resources(records)).withColumn(
        "content", F.encode(F.col("upload"), "UTF-8"))
    res = catalog.merge_resources(resources, winners).drop("action", "collisions")
    return orgs, dss, res


def canonical(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_publishing_twice_changes_nothing(spark, records):
    orgs, dss, res = merged_snapshot(spark, records, spark.createDataFrame([], EMPTY_ORGS),
                                     spark.createDataFrame([], EMPTY_DATASETS),
                                     spark.createDataFrame([], EMPTY_RESOURCES))
    res = res.withColumn("resource_id", F.coalesce("resource_id", F.xxhash64("dataset", "name")))
    orgs2, dss2, res2 = merged_snapshot(spark, records, orgs.withColumn("created_at", F.current_timestamp()),
                                        dss.withColumn("metadata_modified", F.current_timestamp()),
                                        res.withColumn("size", F.length("content").cast("long"))
                                        .withColumn("last_modified", F.current_timestamp()))
    assert canonical(orgs2) == canonical(orgs)
    assert canonical(dss2.select(*dss.columns)) == canonical(dss)
    assert canonical(res2) == canonical(res)


def test_purge_cascades(spark):
    orgs = spark.createDataFrame([("a", "A", "active", None), ("b", "B", "deleted", None)], EMPTY_ORGS)
    dss = spark.createDataFrame([("d1", "", "", "a", "dataset", None, None), ("d2", "", "", "b", "dataset", None, None),
                                 ("d3", "", "", "zz", "dataset", None, None)], EMPTY_DATASETS)
    res = spark.createDataFrame([(1, "d1", "x", None, None, None, None, None, None),
                                 (2, "d2", "y", None, None, None, None, None, None)], EMPTY_RESOURCES)
    removed, o, d, r = catalog.purge_catalog(orgs, dss, res, ["b", "zz", "nothing"])
    assert sorted(tuple(x) for x in removed.collect()) == [("dataset", "d2"), ("dataset", "d3"),
                                                           ("organization", "b"), ("resource", "2")]
    assert [x["name"] for x in o.collect()] == ["a"] and [x["resource_id"] for x in r.collect()] == [1]
