"""Reading, validating and writing manifests; documents here are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfmark.sources import manifests

GOOD = json.dumps({
    "fieldwork": [{"package_id": "fieldwork", "upload": "/in/fieldwork.zip!/docs/plan.docx", "name": "Field plan",
                "description": "Plan", "format": "DOCX", "mimetype": None, "created": "2021-03-04T03:06:07Z",
                "extras": {"source_identifier": "/in/fieldwork.zip!/docs/plan.docx"}},
               {"package_id": "fieldwork", "upload": "/in/fieldwork.zip!/b.txt", "name": "b"}],
    "empty": [],
}, indent=2)
DUPLICATE = '{\n "a": [{"upload": "x"}],\n "b": [{"upload": "y"}],\n "a": [{"upload": "z1"}, {"upload": "z2"}]\n}'
BOM = "﻿" + '{"p": [{"upload": "u"}]}'
TRUNCATED = GOOD[: len(GOOD) // 2]
NO_UPLOAD = '{"p": [{"name": "n"}]}'
NULL_UPLOAD = '{"p": [{"upload": null}]}'


@pytest.fixture(scope="module")
def docs(spark):
    bodies = [GOOD, DUPLICATE, BOM, TRUNCATED, "{}", NO_UPLOAD, NULL_UPLOAD, "[1, 2]", '{"p": [1]}', '{"p": null}',
              '{"p": [null]}', '{"p": []} trailing']
    return spark.createDataFrame([(i + 1, b) for i, b in enumerate(bodies)], "manifest_id bigint, body string")


def read(docs, manifest_id):
    return [r.asDict() for r in manifests.read_manifest(docs, manifest_id).orderBy(F.col("record_pos").asc_nulls_last()).collect()]


def test_read_in_document_order_with_defaults(docs):
    got = read(docs, 1)
    assert [(r["package_id"], r["record_pos"], r["upload"]) for r in got] == [
        ("fieldwork", 0, "/in/fieldwork.zip!/docs/plan.docx"), ("fieldwork", 1, "/in/fieldwork.zip!/b.txt"),
        ("empty", None, None)]
    first, second = got[0], got[1]
    assert first["mimetype"] is None and first["format"] == "DOCX" and first["created"] == "2021-03-04T03:06:07Z"
    assert (second["description"], second["format"], second["mimetype"]) == ("", "", "")
    assert second["last_modified"] is None
    empty = got[2]
    assert all(empty[k] is None for k in ("upload", "name", "description", "format", "mimetype", "created",
                                          "last_modified"))


def test_repeated_package_key_later_value_at_earlier_position(docs):
    got = read(docs, 2)
    assert [(r["package_id"], r["record_pos"], r["upload"]) for r in got] == [
        ("a", 0, "z1"), ("a", 1, "z2"), ("b", 2, "y")]


def test_leading_bom_is_allowed(docs):
    assert [r["upload"] for r in read(docs, 3)] == ["u"]


@pytest.mark.parametrize("manifest_id", [4, 6, 7, 8, 9, 10, 11, 12])
def test_bad_manifests_fail_the_job(docs, manifest_id):
    with pytest.raises(Exception):
        manifests.read_manifest(docs, manifest_id).count()


def test_validation(docs):
    got = {r["manifest_id"]: r for r in manifests.validate_manifests(docs).collect()}
    assert (got[1]["valid"], got[1]["packages"], got[1]["records"], got[1]["duplicate_keys"]) == (True, 2, 2, False)
    assert (got[2]["valid"], got[2]["packages"], got[2]["records"], got[2]["duplicate_keys"]) == (True, 2, 3, True)
    assert got[3]["valid"] and got[5]["valid"] and got[5]["packages"] == 0
    assert [got[i]["problem"] for i in (4, 6, 7, 8, 9, 10, 11, 12)] == [
        "malformed", "missing_upload", "missing_upload", "malformed", "malformed", "malformed", "malformed",
        "malformed"]
    assert got[4]["packages"] is None and got[4]["records"] is None


def test_latest_valid_manifest(docs):
    assert manifests.latest_valid_manifest(docs) == 5


def read_document(spark, path: str) -> str:
    """Concatenate the part files of a written document in name order."""
    rows = spark.read.text(path).select(F.input_file_name().alias("f"), "value").collect()
    return "".join(r["value"] + "\n" for r in sorted(rows, key=lambda r: r["f"]))


def test_written_document_round_trips(spark, tmp_path):
    rec = "struct<package_id:string,upload:string,name:string,description:string,format:string,mimetype:string," \
          "created:string,last_modified:string,extras:map<string,string>>"
    rows = [("b", [0, 1], ("b", "/in/b.zip!/x", "x", "d", "TXT", None, None, "2021-03-04T03:06:07Z", {"k": "v"})),
            ("b", [0], ("b", "/in/b.zip!/d", "d", "d", "DOCX", "text/plain", "2021-01-01T00:00:00Z", None, {})),
            ("a", None, None), ("c", [2], ("c", "/in/c.txt", "c", "d", "TXT", "text/plain", None, None, {}))]
    records = spark.createDataFrame(rows, f"package_id string, entry_order array<int>, record {rec}")
    out = str(tmp_path / "manifest")
    manifests.write_manifest_document(records.repartition(3), out)
    parsed = json.loads(read_document(spark, out))
    assert list(parsed) == ["a", "b", "c"]
    assert parsed["a"] == []
    assert [r["upload"] for r in parsed["b"]] == ["/in/b.zip!/d", "/in/b.zip!/x"]
    first, second = parsed["b"]
    assert "last_modified" not in first and first["created"] == "2021-01-01T00:00:00Z"
    assert "created" not in second and second["mimetype"] is None and second["extras"] == {"k": "v"}


def test_empty_document(spark, tmp_path):
    rec = "struct<package_id:string,upload:string>"
    records = spark.createDataFrame([], f"package_id string, entry_order array<int>, record {rec}")
    out = str(tmp_path / "empty")
    manifests.write_manifest_document(records, out)
    assert json.loads(read_document(spark, out)) == {}
