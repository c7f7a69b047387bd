"""Archive expansion, classification, parsing and fetching over archives built in the test.

Every archive here is made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from shelfmark.config import CatalogRules
from shelfmark.operators import archives, fetch, outcomes as outcome_ops, records
from shelfmark.plans.extraction import Extraction
from shelfmark.sources import folders


def make_zip(members, *, utf8_flag=True):
    """ZIP bytes from ``[(name, bytes)]``; a name ending in / is a directory entry."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def raw_name_zip(raw_name: bytes, data: bytes) -> bytes:
    """ZIP with one member whose stored name bytes are ``raw_name`` and no UTF-8 flag."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_STORED) as zf:
        zf.writestr("X" * len(raw_name), data)
    out = bytearray(buf.getvalue())
    placeholder = b"X" * len(raw_name)
    start = 0
    while (pos := out.find(placeholder, start)) >= 0:
        out[pos:pos + len(raw_name)] = raw_name
        start = pos + len(raw_name)
    return bytes(out)


def encrypted_member_zip() -> bytes:
    """ZIP whose first member is flagged as encrypted (the flag is set in both headers)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_STORED) as zf:
        zf.writestr("secret.txt", b"not really encrypted")
        zf.writestr("open.txt", b"An open member with enough text in it.")
    out = bytearray(buf.getvalue())
    local = out.find(b"PK\x03\x04")
    central = out.find(b"PK\x01\x02")
    out[local + 6] |= 0x1
    out[central + 8] |= 0x1
    return bytes(out)


TEXT = b"Plain text body of a made-up catalogue file, long enough to describe."


@pytest.fixture(scope="module")
def intake(spark):
    inner = make_zip([("c.txt", TEXT)])
    deep = make_zip([("leaf.txt", TEXT)])
    for level in range(8):
        deep = make_zip([(f"level{level}.zip", deep)])
    files = {
        "/in/a.zip": make_zip([("b.ZIP", inner), ("d/", b""), ("../d/", b""), ("dup.txt", b"first copy"),
                               ("dup.txt", b"second copy"), ("d\\back.txt", TEXT), ("empty.txt", b""),
                               ("~old.zip", inner), ("bad.zip", b"PK\x03\x04 truncated"),
                               ("gis/x.shp", b"shape"), ("/abs.txt", TEXT)]),
        "/in/~old.zip": make_zip([("kept.txt", TEXT)]),
        "/in/empty.zip": make_zip([]),
        "/in/a.dat": make_zip([("x.txt", TEXT)]),
        "/in/a.pdf": b"%PDF-1.4\n/Title (Loose pdf)\n%%EOF",
        "/in/broken.zip": b"this is not a zip archive at all",
        "/in/truncated.zip": make_zip([("t.txt", TEXT)])[:-30],
        "/in/utf8name.zip": raw_name_zip("café.txt".encode("utf-8"), TEXT),
        "/in/cp437name.zip": raw_name_zip("café.txt".encode("cp437"), TEXT),
        "/in/enc.zip": encrypted_member_zip(),
        "/in/deep.zip": deep,
        "/in/notes.log": b"log line",
        "/in/bomb.zip": make_zip([("zeros.txt", b"0" * 3_000_000), ("small.txt", TEXT)]),
        "/in/spaced.html": b"\xef\xbb\xbf" + b" \n" * 2000 + b"<!DOCTYPE html><html><title>T</title><body>Body</body></html>",
    }
    rows = [(p, len(b), bytearray(b)) for p, b in files.items()]
    return spark.createDataFrame(rows, "source_path string, length bigint, content binary")


@pytest.fixture(scope="module")
def samples(spark):
    # Made-up labelled sentences, enough for a profile to exist.
    data = [(i, "en", "the quick brown fox jumps over the lazy dog and the cat", "reviewed") for i in range(5)] + [
        (10 + i, "nl", "de snelle bruine vos springt over de luie hond en de kat", "reviewed") for i in range(5)]
    return spark.createDataFrame(data, "sample_id bigint, lang string, text string, label_source string")


@pytest.fixture(scope="module")
def extraction(spark, intake, samples):
    return Extraction(spark, sources=intake, samples=samples)


@pytest.fixture(scope="module")
def outcomes(extraction):
    got = {}
    for r in extraction.classified.select("locator", "status", "reason", "error_code").collect():
        got.setdefault(r["locator"], []).append((r["status"], r["reason"]))
    return got


def test_nested_archive_expands_and_chains_locators(outcomes):
    assert outcomes["/in/a.zip!/b.ZIP"] == [("archive", None)]
    assert outcomes["/in/a.zip!/b.ZIP!/c.txt"] == [("resource", None)]


def test_top_level_name_rules_are_skipped_but_nested_ones_apply(outcomes):
    assert outcomes["/in/~old.zip"] == [("archive", None)]
    assert outcomes["/in/~old.zip!/kept.txt"] == [("resource", None)]
    assert outcomes["/in/a.zip!/~old.zip"] == [("ignored", "prefix")]
    assert "/in/a.zip!/~old.zip!/c.txt" not in outcomes


def test_directories_and_unsafe_names(outcomes):
    assert outcomes["/in/a.zip!/d/"] == [("directory", None)]
    assert outcomes["/in/a.zip!/../d/"] == [("error", "unsafe_path")]
    assert outcomes["/in/a.zip!//abs.txt"] == [("error", "unsafe_path")]


def test_duplicate_names_are_separate_entries(extraction):
    dup = extraction.entries.where(F.col("locator") == "/in/a.zip!/dup.txt").select("entry_order", "content")
    got = sorted((r[0], bytes(r[1])) for r in dup.collect())
    assert got == [([3], b"first copy"), ([4], b"second copy")]


def test_broken_archives(outcomes):
    assert outcomes["/in/broken.zip"] == [("error", "corrupt_archive")]
    assert outcomes["/in/truncated.zip"] == [("error", "corrupt_archive")]
    assert outcomes["/in/a.zip!/bad.zip"] == [("error", "corrupt_archive")]
    assert outcomes["/in/enc.zip!/secret.txt"] == [("error", "io_error")]
    assert outcomes["/in/enc.zip!/open.txt"] == [("resource", None)]


def test_member_names_without_utf8_flag(extraction):
    names = {r[0]: r[1] for r in extraction.entries.where(F.col("depth") == 1)
             .select("source_path", "entry_name").collect()}
    assert names["/in/utf8name.zip"] == "café.txt"
    assert names["/in/cp437name.zip"] == "café.txt"


def test_deep_nesting_has_no_limit(extraction):
    deepest = extraction.entries.where(F.col("source_path") == "/in/deep.zip").agg(F.max("depth")).first()[0]
    assert deepest == 9


def test_loose_files(outcomes):
    assert outcomes["/in/a.dat"] == [("resource", None)]
    assert outcomes["/in/notes.log"] == [("ignored", "extension")]
    assert outcomes["/in/a.zip!/gis/x.shp"] == [("ignored", "extension")]


def test_report_rows_and_summary(extraction, intake):
    rows = {r["source"]: (r["outcome"], r["code"]) for r in extraction.outcome_rows.collect()}
    assert rows["/in/a.zip!/empty.txt"] == ("error", "parse_failed")
    assert rows["/in/a.zip!/b.ZIP!/c.txt"] == ("result", None)
    assert "/in/a.zip!/d/" not in rows and "/in/a.zip!/b.ZIP" not in rows
    summary = {r["source_path"]: r for r in records.summarize_sources(intake, extraction.outcome_rows).collect()}
    assert len(summary) == 14
    assert (summary["/in/empty.zip"]["resources"], summary["/in/empty.zip"]["errors"]) == (0, 0)
    assert summary["/in/broken.zip"]["errors"] == 1 and summary["/in/broken.zip"]["has_errors"]


def test_content_types(extraction):
    types = {r[0]: r[1] for r in extraction.parsed.select("locator", "content_type").collect()}
    assert types["/in/a.dat"] == "application/zip"
    assert types["/in/a.pdf"] == "application/pdf"
    assert types["/in/a.zip!/b.ZIP!/c.txt"] == "text/plain"
    assert types["/in/spaced.html"] == "text/html"


def test_package_collision_keeps_the_greatest_path(spark, intake, extraction):
    packages = {r["package_id"]: r for r in records.group_packages(intake, extraction.resources).collect()}
    assert packages["a"]["source_path"] == "/in/a.zip"
    assert all(loc.startswith("/in/a.zip!/") for loc in packages["a"]["locators"])
    assert packages["empty"]["resource_count"] == 0 and packages["empty"]["locators"] == []


def test_fetch_returns_the_packed_bytes(spark, intake):
    req = spark.createDataFrame(
        [(1, 0, "/in/a.zip!/b.ZIP!/c.txt"), (1, 1, "/in/a.zip!/dup.txt"), (1, 2, "\\in\\a.zip!/d\\back.txt"),
         (1, 3, "/in/a.zip!/missing.txt"), (1, 4, "/in/nowhere.zip!/x"), (1, 5, "/in/a.zip!/dup.txt!/x"),
         (1, 6, "/in/truncated.zip!/t.txt"), (1, 7, "/in/broken.zip!/x")],
        "manifest_id bigint, record_pos bigint, upload string")
    got = {r["record_pos"]: r for r in fetch.fetch_records(req, intake.select("source_path", "content")).collect()}
    assert bytes(got[0]["content"]) == TEXT
    assert bytes(got[1]["content"]) == b"second copy"
    assert bytes(got[2]["content"]) == TEXT
    assert [(got[i]["reason"], got[i]["depth"]) for i in (3, 4, 5, 6, 7)] == [
        ("missing_member", 0), ("missing_source", 0), ("not_archive", 1), ("unreadable_archive", 0),
        ("not_archive", 0)]


def test_expand_archives_one_level(spark, intake):
    top = archives.expand_archives(intake)
    a = top.where(F.col("source_path") == "/in/a.zip").orderBy("entry_order").select("entry_order", "entry_name")
    assert [r[1] for r in a.collect()][:3] == ["b.ZIP", "d/", "../d/"]
    bad = top.where(F.col("source_path") == "/in/broken.zip").collect()
    assert len(bad) == 1 and bad[0]["error_code"] == "corrupt_archive" and bad[0]["entry_order"] is None
    assert top.where(F.col("source_path") == "/in/empty.zip").count() == 0
    assert top.where(F.col("source_path") == "/in/a.dat").count() == 0


def test_decompression_bomb_audit(extraction):
    flagged = outcome_ops.inflated_members(extraction.entries).collect()
    assert [(r["locator"], r["inflated_bytes"]) for r in flagged] == [("/in/bomb.zip!/zeros.txt", 3_000_000)]
    assert flagged[0]["stored_bytes"] * 100 <= 3_000_000


def test_extractor_hook_replaces_a_type(spark, intake, samples):
    def pdf_text(data: bytes) -> dict:
        # A made-up extractor standing in for a real PDF library.
        return {"text": "Text found by the hook in a made-up PDF file.", "title": "Hooked"}

    ex = Extraction(spark, sources=intake, samples=samples, extractors={"application/pdf": pdf_text})
    row = ex.parsed.where(F.col("locator") == "/in/a.pdf").collect()[0]
    assert (row["content_type"], row["title"], row["text_status"]) == ("application/pdf", "Hooked", "ok")
    assert row["text_head"].startswith("Text found by the hook")


def test_deferred_levels_give_the_same_entries(spark, intake):
    from dataclasses import replace

    from shelfmark.config import DEFAULT_RULES

    cols = ["source_path", "entry_order", "depth", "entry_name", "locator", "is_directory", "error_code",
            "stored_bytes", "inflated_bytes"]

    def rows(rules, keep):
        df = archives.expand_entries(intake, rules, nested=True, keep_archive_bytes=keep)
        return sorted(tuple(r) for r in df.select(*cols, F.sha1("content")).collect())

    every_level = replace(DEFAULT_RULES, level_budget_bytes=0)
    every_member = replace(DEFAULT_RULES, level_budget_bytes=0, max_container_pieces=1000)
    for keep in (True, False):
        expected = rows(DEFAULT_RULES, keep)
        assert rows(every_level, keep) == expected
        assert rows(every_member, keep) == expected


def test_pieces_cover_every_member_once():
    from dataclasses import replace

    from shelfmark.config import DEFAULT_RULES

    sizes = [5, 0, 7, 100, 1, 1, 1, 0, 50]
    for budget, pieces in ((0, 4), (10, 4), (1000, 16), (0, 1000)):
        got = archives.plan_pieces(sizes, replace(DEFAULT_RULES, level_budget_bytes=budget,
                                                  max_container_pieces=pieces))
        assert got[0][0] == 0 and got[-1][1] == len(sizes)
        assert all(a < b for a, b in got) and all(got[i][1] == got[i + 1][0] for i in range(len(got) - 1))
        assert len(got) <= max(pieces, 1) + 1


def test_one_level_listing_with_pieces(spark, intake):
    from dataclasses import replace

    from shelfmark.config import DEFAULT_RULES

    def rows(rules):
        df = archives.expand_archives(intake, rules)
        return sorted(tuple(r) for r in df.select("source_path", "entry_order", "entry_name", "locator",
                                                  "is_directory", F.sha1("content"), "error_code").collect())

    assert rows(replace(DEFAULT_RULES, level_budget_bytes=0, max_container_pieces=1000)) == rows(DEFAULT_RULES)


def test_one_path_of_archives_stays_open(monkeypatch):
    def packed(members):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as box:
            for name, content in members.items():
                box.writestr(name, content)
        return out.getvalue()

    inner = {f"{i}.zip": packed({"a.txt": f"a{i}", "b.txt": f"b{i}"}) for i in range(5)}
    opened = []
    monkeypatch.setattr(fetch, "open_archive", lambda data, plain=fetch.open_archive: opened.append(len(data)) or plain(data))
    resolver = fetch.ArchiveResolver(packed(inner))
    for i in range(5):
        for name in "ab":
            assert resolver.resolve(f"/x.zip!/{i}.zip!/{name}.txt") == (f"{name}{i}".encode(), None, 2)
            assert len(resolver._containers) == 2
    assert len(opened) == 6


def test_stored_archives_are_expanded_where_they_lie(spark, tmp_path):
    # Made-up files: an archive of several ranges with an inner archive, a damaged one and a loose file.
    inner = make_zip([("deep/a.txt", b"deep")])
    (tmp_path / "big.ZIP").write_bytes(make_zip([(f"m{i}.txt", bytes([65 + i]) * 1000) for i in range(9)] + [("in.zip", inner)]))
    (tmp_path / "bad.zip").write_bytes(b"PK no archive")
    (tmp_path / "loose.txt").write_bytes(b"loose")
    rules = CatalogRules(level_budget_bytes=2500, max_container_pieces=16)
    rows = lambda files: sorted(map(repr, archives.expand_entries(files, rules, keep_archive_bytes=False).collect()))
    away = folders.read_files(spark, [str(tmp_path)], in_place=rules.archive_extensions)
    assert {r["source_path"].rsplit("/", 1)[1]: r["content"] is None for r in away.collect()} == {"big.ZIP": True, "bad.zip": True, "loose.txt": False}
    got = rows(away)
    assert got == rows(folders.read_files(spark, [str(tmp_path)]).drop("stored")) and len(got) == 14


def test_a_range_of_a_stored_archive_reads_its_members_only(tmp_path):
    path = tmp_path / "big.zip"
    with zipfile.ZipFile(path, "w") as zf:
        for i in range(40):
            zf.writestr(f"{i}.bin", os.urandom(1_000_000))
    read = []

    class Counted(folders.StoredFile):
        def readinto(self, buffer):
            read.append(super().readinto(buffer))
            return read[-1]

    file = io.BufferedReader(Counted(str(path)), archives.READ_AHEAD)
    rows = list(archives.walk_container(str(path), [], str(path), file, False, CatalogRules(), True, start=20, stop=22))
    assert [len(r[6]) for r in rows] == [1_000_000] * 2
    assert sum(read) < 6_000_000 < path.stat().st_size


@pytest.mark.parametrize("members", [[], [("a", b"")]])
def test_short_stored_archives_are_readable(tmp_path, members):
    (tmp_path / "a.zip").write_bytes(make_zip(members))
    opened = archives.open_archive(io.BufferedReader(folders.StoredFile(str(tmp_path / "a.zip"))))
    assert opened is not None and len(opened[1]) == len(members)


def test_failing_storage_is_no_damaged_archive(tmp_path):
    (tmp_path / "a.zip").write_bytes(make_zip([("a.txt", b"a" * 100)]))

    class Failing(folders.StoredFile):
        def readinto(self, buffer):
            self.failure = OSError("connection lost")
            raise self.failure

    with pytest.raises(OSError, match="connection lost"):
        archives.open_archive(io.BufferedReader(Failing(str(tmp_path / "a.zip"))))
