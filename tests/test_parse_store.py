"""Parsing each distinct content once; and pages and PDF strings that are easily misread (made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import documents
from shelfmark.plans import parse_store
from shelfmark.plans.extraction import ENTRY_KEY, Extraction


def test_stored_results_replace_parsing(spark, sf001, tmp_path):
    plain = Extraction(spark, sf001)
    rows = lambda df: sorted(map(repr, df.select(sorted(df.columns)).collect()))
    first = parse_store.store_parse_results(spark, sf001, out_dir=str(tmp_path / "one"))
    stored = spark.read.parquet(str(tmp_path / "one"))
    assert rows(Extraction(spark, sf001, results=stored).parsed) == rows(plain.parsed)
    digests = plain.classified.where("status = 'resource'").select(F.sha2("content", 256).alias("d")).collect()
    counts = {d["d"]: 0 for d in digests}
    for d in digests:
        counts[d["d"]] += 1
    assert {r["content_sha256"]: r["entries"] for r in first.collect()} == counts and first.count() == len(counts)

    # A second run parses nothing, keeps old results and gives the same rows.
    def refuse(*_):
        raise AssertionError("parsed again")

    old = stored.limit(1).withColumn("content_sha256", F.lit("gone"))
    again = parse_store.store_parse_results(spark, sf001, stored.unionByName(old), str(tmp_path / "two"))
    assert rows(again.where("entries > 0")) == rows(first)
    assert [r["content_sha256"] for r in again.where("entries = 0").collect()] == ["gone"]
    held = plain.classified.where("status = 'resource'")
    refusing = dict.fromkeys(["text/plain", "text/html", "application/zip", "application/pdf"], refuse)
    assert documents.parse_contents(held, extractors=refusing, stored=stored).where("text_status = 'parse_failed'").count() == stored.where("text_status = 'parse_failed'").count()


def test_written_results_carry_their_counts(spark, sf001, tmp_path):
    first = parse_store.store_parse_results(spark, sf001, out_dir=str(tmp_path / "one"))
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan  # nothing is hashed or counted again
    older = spark.read.parquet(str(tmp_path / "one")).drop("entries")  # a table that holds results only
    again = parse_store.store_parse_results(spark, sf001, older, str(tmp_path / "two"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))


def test_names_need_no_bytes(spark, sf001):
    ex = Extraction(spark, sf001)
    full = ex.entries.select(*ENTRY_KEY, "entry_name", "locator", "is_directory", "depth")
    assert sorted(map(repr, ex.names.select(full.columns).collect())) == sorted(map(repr, full.collect()))


@pytest.mark.parametrize("page,text", [
    (b"<html><head><title>t</title><p>text", "text"), (b"<html><head><meta charset=x><body>a<p>b", "ab"),
    (b"<html><head><title>t</title></head>x", "x"), (b"<!doctype html><title>t</title><div>y</div>", "y"),
])
def test_head_ends_where_it_must(page, text):
    found = documents.inspect_document("text/html", page, 100)
    assert (found["text"], found["title"]) == (text, "t" if b"title" in page else None)


@pytest.mark.parametrize("string,title", [
    (b"(Annual report (2023) summary)", "Annual report (2023) summary"), (rb"(a \) b \(c)", "a ) b (c"), (b"(open (", "open ("),
    (b"(\xef\xbb\xbfcaf\xc3\xa9)", "café"), (b"<FEFF00e9>", "é"), (b"(see /Author (x))", "see /Author (x)"),
])
def test_pdf_strings(string, title):
    pdf = b"%PDF-1.4\n1 0 obj << /Title " + string + b" /Subject (s) >> endobj trailer << /Info 1 0 R >>"
    found = documents.inspect_document("application/pdf", pdf, 100)
    assert found["title"].removesuffix(" /Subject (s) >> ") == title
