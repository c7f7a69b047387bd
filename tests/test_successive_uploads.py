"""Successive uploads as one plan against a plain loop over manifests (made up for the test)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import catalog
from shelfmark.plans import publishing
from shelfmark.sources import manifests

RECORD = lambda source, name, kind="TXT": {"upload": f"/in/{source}!/{name}", "format": kind}
BODIES = {
    3: {"Road data": [RECORD("x.zip", "a.txt"), RECORD("x.zip", "b.txt")], "empty": []},
    5: {"road-data": [RECORD("x.zip", "a.txt", "CSV"), {"name": "no upload"}], "old": [RECORD("y.zip", "k.txt"), RECORD("y.zip", "k.csv")]},
    6: None,
    9: {"Road data": [RECORD("x.zip", "c.txt")], "empty": [RECORD("x.zip", "a.txt")]},
}


@pytest.fixture
def tables(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    time = "TIMESTAMP '2024-01-01'"
    write("manifest_docs", [(i, json.dumps(b) if b is not None else "{broken") for i, b in BODIES.items()], "manifest_id bigint, body string")
    write("source_files", [("/in/x.zip", bytearray(b"PK"))], "source_path string, content binary")
    for name, row in {
        "portal_organizations": f"'old' name, 'Old' title, 'active' state, {time} created_at",
        "portal_datasets": f"'old' name, 'Old' title, '' notes, 'old' owner_org, 'dataset' type, CAST(NULL AS array<struct<key:string,value:string>>) extras, {time} metadata_modified",
        "portal_resources": f"CAST(i AS BIGINT) resource_id, 'old' dataset, IF(i = 9, 'z', 'k') name, 'TXT' format, 'm' mimetype, 'l' locator, 1L size, X'00' content, {time} last_modified",
    }.items():
        spark.sql(f"SELECT {row} FROM (SELECT explode(array(7, 8, 9)) i) {'LIMIT 1' if 'resources' not in name else ''}").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def plain_loop(spark, tables):
    """Each manifest merged on its own over what the one before left."""
    orgs, dss, res = ([r.asDict() for r in spark.read.parquet(f"{tables}/portal_{n}.parquet").collect()] for n in ("organizations", "datasets", "resources"))
    have = {("organization", o["name"]) for o in orgs} | {("dataset", d["name"]) for d in dss} | {("resource", f"{r['dataset']}/{r['name']}") for r in res}
    rows, last = set(), {}
    docs = spark.read.parquet(f"{tables}/manifest_docs.parquet")
    for i in sorted(BODIES):
        if BODIES[i] is None:
            continue
        recs = manifests.well_formed_records(docs.where(F.col("manifest_id") == i))
        packages = {r["name"] for r in catalog.datasets_per_package(recs).collect()}
        winners = {f"{r['dataset']}/{r['name']}": r["format"] for r in catalog.resource_winners(catalog.incoming_resources(recs)).collect()}
        named = {(kind, p) for p in packages for kind in ("organization", "dataset")} | {("resource", k) for k in winners}
        rows |= {(i, *key, "inserted" if key not in have else "kept" if key[0] == "organization" else "updated") for key in named}
        have |= named
        last |= winners
    return rows, have, last


def test_uploads_equal_a_plain_loop(spark, tables, tmp_path):
    out = str(tmp_path / "snapshot")
    got = {tuple(r) for r in publishing.publish_successive_manifests(spark, tables, out).select("manifest_id", "kind", "object_key", "action").collect()}
    rows, have, formats = plain_loop(spark, tables)
    assert got == rows
    assert [r[0] for r in spark.read.parquet(f"{out}/skipped_manifests").collect()] == [6]

    stored = {n: spark.read.parquet(f"{out}/{n}") for n in ("organizations", "datasets", "resources")}
    for name, table in stored.items():
        assert set(spark.read.parquet(f"{tables}/portal_{name}.parquet").columns) <= set(table.columns)
    resources = stored["resources"].collect()
    assert {("resource", f"{r['dataset']}/{r['name']}") for r in resources} == {k for k in have if k[0] == "resource"}
    assert len({r["resource_id"] for r in resources}) == len(resources)
    assert {r["resource_id"]: r["name"] for r in resources if r["resource_id"] < 10} == {7: "k", 9: "z"}
    assert {k: f for k, f in ((f"{r['dataset']}/{r['name']}", r["format"]) for r in resources) if k in formats} == formats

    # The same uploads over that snapshot insert nothing and keep every id.
    again = publishing.publish_successive_manifests(spark, tables, str(tmp_path / "again"), **stored)
    assert again.where("action = 'inserted'").isEmpty()
    ids = {r["resource_id"] for r in spark.read.parquet(f"{tmp_path}/again/resources").collect()}
    assert ids == {r["resource_id"] for r in resources}


def test_bytes_are_fetched_once(spark, sf001):
    records = manifests.well_formed_records(spark.read.parquet(f"{sf001}/manifest_docs.parquet"))
    winners = publishing._winners(catalog.incoming_resources(records))
    merged = catalog.merge_resources(spark.read.parquet(f"{sf001}/portal_resources.parquet"), publishing._fetched(spark, sf001, winners), stored=True, keys=winners)
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
