"""Odd inputs that jobs once read wrongly (all contents are made up for the tests)."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from shelfmark.config import DEFAULT_RULES
from shelfmark.operators.archives import walk_container
from shelfmark.operators.documents import WORD_TYPE, _office, _pdf
from shelfmark.operators.fetch import ArchiveResolver
from shelfmark.operators.language import training_rows
from shelfmark.plans.publishing import portal_count_drift, publish, publish_catalog
from shelfmark.sources import intake, manifests


def archive(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name.replace("__", "."), data)
    return out.getvalue()


@pytest.mark.parametrize("body", ['{"a":[]}{"b":[]}', '{"a":[]} x }', "{'a': []}", '{"a":[]},{"b":[]}', "", None])
def test_manifest_must_be_one_object(spark, body):
    docs = spark.createDataFrame([(1, body)], "manifest_id long, body string")
    assert manifests.parse_bodies(docs).first()["malformed"]


def test_repeated_manifest_keys_take_the_last_value_at_the_first_place(spark):
    body = '{"b":[{"upload":"1"}],"a":[],"b":[{"upload":"2","upload":"3"}]}'
    docs = spark.createDataFrame([(1, body)], "manifest_id long, body string")
    rows = manifests.flatten(manifests.parse_bodies(docs)).orderBy("package_pos").collect()
    assert [(r["package_id"], r["upload"]) for r in rows] == [("b", "3"), ("a", None)]


def test_paths_without_a_folder_are_not_folders(spark):
    files = spark.createDataFrame([("plain.txt",), ("/in/a.zip",)], "source_path string")
    asked = spark.createDataFrame([(1, "plain.txt/"), (2, ""), (3, "/in"), (4, "plain.txt")], "request_id long, path string")
    got = {r["request_id"]: r["kind"] for r in intake.route_sources(asked, files).collect()}
    assert got == {1: "missing", 2: "directory", 3: "directory", 4: "file"}


def test_datasets_without_a_recorded_count_drift(spark, tmp_path):
    extras = "array<struct<key string, value string>>"
    spark.createDataFrame([("a", [("other", "1")]), ("b", [("resource_count", "0" * 20 + "1")]), ("c", None)], f"name string, extras {extras}").write.parquet(f"{tmp_path}/portal_datasets.parquet")
    spark.createDataFrame([("a",), ("b",)], "dataset string").write.parquet(f"{tmp_path}/portal_resources.parquet")
    got = {r["name"]: (r["recorded"], r["stored"]) for r in portal_count_drift(spark, str(tmp_path)).collect()}
    assert got == {"a": (None, 1), "c": (None, 0)}


def test_any_label_is_trained_on(spark):
    rows = spark.createDataFrame([("pl", "tekst"), (None, "x"), ("EN-gb", "text")], "lang string, text string")
    assert {r["language"] for r in training_rows(rows).collect()} == {"pl", "en"}


def test_text_boxes_are_read_once():
    inner = "<w:p><w:r><w:t>box</w:t></w:r></w:p>"
    xml = f'<w:document xmlns:w="urn:w" xmlns:m="urn:m"><w:p><w:r><w:t>one</w:t><m:t>no</m:t>{inner}</w:r></w:p></w:document>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("word/document.xml", xml)
    assert _office(out.getvalue(), WORD_TYPE)["text"] == "one\nbox"


def test_pdf_title_is_the_document_s_own():
    pdf = (b"%PDF-1.4\n1 0 obj <</Title (\\376\\377\\000C\\000a\\000f\\000\\351) /Author <4a6f>>> endobj\n"
           b"2 0 obj <</Title (Chapter 3) /Parent 9 0 R>> endobj\ntrailer <</Info 1 0 R>>")
    found = _pdf(pdf)
    assert (found["title"], found["creator"]) == ("Café", "Jo")


def test_members_of_archives_with_leading_bytes_are_fetched_and_opened_once(monkeypatch):
    inner = archive(a__txt=b"A", b__txt=b"B")
    resolver = ArchiveResolver(b"stub" + archive(in__zip=inner))
    reads = []
    real = zipfile.ZipFile.read
    monkeypatch.setattr(zipfile.ZipFile, "read", lambda self, info, *a: reads.append(info) or real(self, info, *a))
    assert resolver.resolve("x!/in.zip!/a.txt")[:2] == (b"A", None)
    assert resolver.resolve("x!/in.zip!/b.txt")[:2] == (b"B", None)
    assert len(reads) == 3
    assert ArchiveResolver(b"text").resolve("x!/a")[1] == "not_archive"


def test_damaged_inner_archives_are_corrupt_archives():
    data = bytearray(archive(in__zip=archive(a__txt=b"A" * 500)))
    data[45:60] = b"\xff" * 15
    rows = [r for r in walk_container("/x.zip", [], "/x.zip", bytes(data), True, DEFAULT_RULES, True, False, None, None) if r[3] == "in.zip"]
    assert [r[7] for r in rows] == ["corrupt_archive"]


def test_publishing_over_a_published_snapshot_inserts_nothing(spark, sf001, tmp_path):
    first = publish_catalog(spark, sf001, str(tmp_path / "one")).collect()
    assert any(r["action"] == "inserted" and r["kind"] == "resource" for r in first)
    stored = [spark.read.parquet(f"{tmp_path}/one/{name}") for name in ("organizations", "datasets", "resources")]
    assert stored[2].where("resource_id is null or last_modified is null").isEmpty()
    assert stored[2].select("resource_id").distinct().count() == stored[2].count()
    second = publish(spark, sf001, "package", str(tmp_path / "two"), *stored).collect()
    assert not [r for r in second if r["action"] == "inserted"]
