"""Refreshing a catalogue night after night; files are made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from shelfmark.plans import refresh
from shelfmark.plans.language_jobs import fitted_profiles

FILES = "source_path string, length bigint, modified timestamp, content binary"
EVENTS = "run_id bigint, source_path string, event string, logged_at timestamp, detail string"
OLD = dt.datetime(2020, 1, 1)


def archive(**members: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as box:
        for name, text in members.items():
            box.writestr(f"{name}.txt", text)
    return out.getvalue()


def table(spark, files: dict[str, tuple[bytes, dt.datetime]]):
    return spark.createDataFrame([(p, len(c), m, bytearray(c)) for p, (c, m) in files.items()], FILES)


def state(catalog: refresh.Catalog) -> dict:
    plain = lambda df: sorted((r.asDict(recursive=True) for r in df.select(*sorted(df.columns)).collect()), key=repr)
    return {name: plain(getattr(catalog, name)) for name in ("packages", "records", "outcomes", "summary")}


@pytest.fixture(scope="module")
def profiles(spark, sf001):
    return fitted_profiles(spark, sf001)


def test_refreshed_catalogue_equals_a_full_run(spark, profiles, tmp_path):
    soon = dt.datetime.now() + dt.timedelta(days=1)
    first = {"/in/a.zip": (archive(one="first text", two=""), OLD), "/in/b.txt": (b"loose", OLD), "/in/b.zip": (archive(b="b"), OLD),
             "/in/c.csv": (b"x;y", OLD), "/in/gone.txt": (b"gone", OLD), "/in/broken.zip": (b"PK", OLD)}
    # b.zip wins package b until it is removed; c.txt takes package c over; a.zip changes.
    second = {k: v for k, v in first.items() if k not in ("/in/b.zip", "/in/gone.txt")}
    second |= {"/in/a.zip": (archive(three="changed text"), soon), "/in/c.txt": (b"newer c", OLD)}
    none = spark.createDataFrame([], EVENTS)
    night = lambda files, folder: {r["source_path"]: (r["cause"], r["resources"], r["errors"]) for r in refresh.refresh(
        spark, table(spark, files), none, str(tmp_path / folder), profiles).collect()}

    assert night(first, "kept") == {"/in/a.zip": ("new", 1, 1), "/in/b.txt": ("new", 1, 0), "/in/b.zip": ("new", 1, 0),
                                    "/in/c.csv": ("new", 1, 0), "/in/gone.txt": ("new", 1, 0), "/in/broken.zip": ("new", 0, 1)}
    assert night(second, "kept") == {"/in/a.zip": ("changed", 1, 0), "/in/b.zip": ("removed", None, None),
                                     "/in/gone.txt": ("removed", None, None), "/in/c.txt": ("new", 1, 0)}
    night(second, "full")
    assert state(refresh.read_catalog(spark, str(tmp_path / "kept"))) == state(refresh.read_catalog(spark, str(tmp_path / "full")))
    # The second run opened the changed and new files, and the one that took package b over.
    opened = spark.read.parquet(str(tmp_path / "kept/summary/run=2")).where("resources IS NOT NULL")
    assert {r["source_path"] for r in opened.collect()} == {"/in/a.zip", "/in/c.txt", "/in/b.txt"}
    assert {r["package_id"] for r in spark.read.parquet(str(tmp_path / "kept/packages/run=2")).collect()} == {"a", "b", "c", "gone"}


def test_causes(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    files = table(spark, {"/a": (b"", at(5)), "/b": (b"", at(5)), "/c": (b"", at(5)), "/d": (b"", at(5))})
    events = spark.createDataFrame([
        (1, "/a", " Finished", at(5), None), (2, "/a", "started", at(9), None), (1, "/b", "FINISHED", at(4), None),
        (1, "/b", "finished", at(3), None), (1, "/c", "failed", at(9), None), (1, "/e", "finished", at(1), None),
        (1, "/f", "started", at(1), None)], EVENTS)
    got = {r["source_path"]: (r["cause"], r["last_finished"]) for r in refresh.source_changes(files, events).collect()}
    assert got == {"/a": (None, at(5)), "/b": ("changed", at(4)), "/c": ("new", None), "/d": ("new", None), "/e": ("removed", at(1))}
