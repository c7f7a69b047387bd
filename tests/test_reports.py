"""Report queries checked against brute-force Python over the same (small) tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmark.plans import extraction, publishing, reports
from shelfmark.plans.extraction import Extraction


def py_slug(value: str) -> str:
    last = value.replace("\\", "/").rsplit("/", 1)[-1]
    dot = last.rfind(".")
    stem = last[:dot] if dot > 0 else last
    s = re.sub(r"[^a-z0-9_-]+", "-", stem.lower()).strip("-") or "item"
    if len(s) > 100:
        s = s[:93].rstrip("-") + "-" + hashlib.sha1(s.encode()).hexdigest()[:6]
    return s


@pytest.fixture(scope="module")
def ex(spark, sf01):
    return Extraction(spark, sf01)


@pytest.fixture(scope="module")
def classified(ex):
    return ex.classified.select("source_path", "entry_order", "depth", "entry_name", "locator", "status", "reason",
                                "content").collect()


def test_approx_distinct_contents_within_bounds(spark, sf01, classified):
    exact = defaultdict(set)
    count = Counter()
    for r in classified:
        if r["status"] == "resource":
            name = r["source_path"].rsplit("/", 1)[-1]
            dot = name.rfind(".")
            pkg = name[:dot] if dot > 0 else name
            exact[pkg].add(bytes(r["content"]) if r["content"] is not None else None)
            count[pkg] += 1
    got = {r["package_id"]: r for r in reports.approx_distinct_contents(spark, sf01).collect()}
    assert set(got) == set(count)
    close = sum(abs(got[p]["distinct_contents"] - len(exact[p])) <= 0.05 * len(exact[p]) for p in got)
    assert close >= 0.95 * len(got)
    assert all(got[p]["entries"] == count[p] and got[p]["distinct_contents"] <= count[p] for p in got)


def test_size_quantiles_within_rank_error(spark, sf01, ex):
    sizes = defaultdict(list)
    rows = ex.parsed.select("content_type", "size").collect()
    from shelfmark.functions import formats
    fmt = {r[0]: r[1] for r in spark.createDataFrame([(r["content_type"],) for r in rows], "c string").distinct()
           .select("c", formats.format_code(formats.bare_mimetype(F.col("c")))).collect()}
    for r in rows:
        sizes[fmt[r["content_type"]]].append(r["size"])
    for r in reports.approx_member_size_quantiles(spark, sf01).collect():
        values = sorted(sizes[r["format"]])
        assert r["entries"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_duplicate_contents(spark, sf01, classified):
    groups = defaultdict(list)
    for r in classified:
        if r["status"] == "resource" and r["content"]:
            groups[bytes(r["content"])].append(r["locator"])
    expected = sorted((hashlib.sha1(b).hexdigest(), len(b), len(v), sorted(v)) for b, v in groups.items() if len(v) > 1)
    got = sorted((r["content_sha1"], r["bytes"], r["copies"], r["locators"])
                 for r in reports.duplicate_content_locators(spark, sf01).collect())
    assert got == expected


def test_depth_reports(spark, sf01, classified):
    per_level = defaultdict(lambda: [0, 0, 0])
    for r in classified:
        lvl = per_level[r["depth"]]
        lvl[0] += 1
        lvl[1] += r["status"] == "archive"
        lvl[2] += r["reason"] == "corrupt_archive"
    got = {r["level"]: [r["entries"], r["opened"], r["corrupt"]] for r in reports.nested_archive_levels(spark, sf01).collect()}
    assert got == dict(per_level)
    profile = {r["source_path"]: r for r in reports.nesting_depth_profile(spark, sf01).collect()}
    archives = {r["source_path"] for r in classified if r["source_path"].lower().endswith(".zip")}
    assert set(profile) == archives
    for path in archives:
        mine = [r for r in classified if r["source_path"] == path]
        assert profile[path]["entries"] == len(mine)
        assert profile[path]["max_depth"] == max(r["depth"] for r in mine)
        assert profile[path]["inner_archives"] == sum(
            r["depth"] > 0 and (r["status"] == "archive" or r["reason"] == "corrupt_archive") for r in mine)


def test_outcome_counts(spark, sf01):
    rows = extraction.split_outcomes(spark, sf01).collect()
    expected = Counter((r["outcome"], r["code"]) for r in rows)
    sources = defaultdict(set)
    for r in rows:
        sources[(r["outcome"], r["code"])].add(r["source_path"])
    got = {(r["outcome"], r["code"]): (r["entries"], r["sources"])
           for r in reports.outcome_counts_by_reason(spark, sf01).collect()}
    assert got == {k: (v, len(sources[k])) for k, v in expected.items()}


def test_duplicate_member_names(spark, sf01, classified):
    groups = defaultdict(list)
    for r in classified:
        if r["depth"] > 0:
            container = r["locator"].rsplit("!/", 1)[0]
            groups[(container, r["entry_name"].replace("\\", "/"))].append(r)
    expected = {}
    for k, v in groups.items():
        if len(v) > 1:
            v = sorted(v, key=lambda r: r["entry_order"])
            expected[k] = (len(v), [r["entry_order"] for r in v])
    got = {(r["container"], r["entry_name"]): (r["copies"], r["orders"])
           for r in reports.duplicate_member_names(spark, sf01).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def manifest_records(spark, sf01):
    from shelfmark.sources import manifests
    docs = spark.read.parquet(f"{sf01}/manifest_docs.parquet")
    return manifests.well_formed_records(docs).select(
        "manifest_id", "package_pos", "package_id", "record_pos", "upload").collect()


def test_resource_slug_collisions(spark, sf01, manifest_records):
    groups = defaultdict(list)
    for r in manifest_records:
        if r["upload"] is not None:
            key = (py_slug(r["package_id"]), py_slug(r["upload"].replace("\\", "/").rsplit("/", 1)[-1]))
            groups[key].append(r)
    expected = {k: (len(v), sorted({r["upload"] for r in v}),
                    max(v, key=lambda r: (r["manifest_id"], r["record_pos"]))["upload"])
                for k, v in groups.items() if len(v) > 1}
    got = {(r["dataset"], r["name"]): (r["records"], r["uploads"], r["survivor"])
           for r in publishing.resource_slug_collisions(spark, sf01).collect()}
    assert got == expected


def test_pending_and_stale_resources(spark, sf01, manifest_records):
    portal = spark.read.parquet(f"{sf01}/portal_resources.parquet").select(
        "resource_id", "dataset", "name").collect()
    stored = {(r["dataset"], r["name"]) for r in portal}
    latest = {}
    for r in manifest_records:
        if r["upload"] is not None:
            key = (py_slug(r["package_id"]), py_slug(r["upload"].replace("\\", "/").rsplit("/", 1)[-1]))
            if key not in stored and (key not in latest or (r["manifest_id"], r["record_pos"]) >
                                      (latest[key]["manifest_id"], latest[key]["record_pos"])):
                latest[key] = r
    got = {(r["dataset"], r["resource_name"]): (r["manifest_id"], r["record_pos"], r["upload"])
           for r in publishing.pending_manifest_records(spark, sf01).collect()}
    assert got == {k: (v["manifest_id"], v["record_pos"], v["upload"]) for k, v in latest.items()}
    incoming = {(py_slug(r["package_id"]), py_slug(r["upload"].replace("\\", "/").rsplit("/", 1)[-1]))
                for r in manifest_records if r["upload"] is not None}
    datasets = {d for d, _ in incoming}
    stale = sorted(r["resource_id"] for r in portal if r["dataset"] in datasets
                   and (r["dataset"], r["name"]) not in incoming)
    assert sorted(r["resource_id"] for r in publishing.stale_portal_resources(spark, sf01).collect()) == stale


def test_records_per_format_and_language(spark, sf01, ex):
    winners = {}
    for (path,) in ex.sources.select("source_path").collect():
        name = path.rsplit("/", 1)[-1]
        dot = name.rfind(".")
        pkg = name[:dot] if dot > 0 else name
        winners[pkg] = max(winners.get(pkg, path), path)
    recs = [r for r in ex.resources.select("source_path", "package_id", "format", "language_uri").collect()
            if winners[r["package_id"]] == r["source_path"]]
    by_format = Counter((r["package_id"], r["format"]) for r in recs)
    got = {(r["package_id"], r["format"]): r["records"] for r in reports.resources_by_format(spark, sf01).collect()}
    assert got == dict(by_format)
    by_lang = Counter((r["package_id"], r["language_uri"]) for r in recs)
    got = {(r["package_id"], r["language_uri"]): r["records"]
           for r in reports.language_mix_per_package(spark, sf01).collect()}
    assert got == dict(by_lang)
