"""Reading an intake folder from storage and routing requested paths; files here are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.sources import folders, intake


def test_every_file_of_a_folder_arrives(spark, tmp_path):
    names = {"top.txt": b"top", ".x": b"dot", "_x": b"line", "empty": b"", "a b*?{c}[d].zip": b"PK"}
    root = tmp_path / "in [a]"
    for folder in (root, root / "k=1"):
        folder.mkdir(parents=True, exist_ok=True)
        for name, content in names.items():
            (folder / name).write_bytes(content)
    read = lambda *paths: {r["source_path"]: (r["length"], bytes(r["content"])) for r in folders.read_files(spark, [str(p) for p in paths], 3).collect()}
    want = lambda folder: {f"{folder}/{n}": (len(c), c) for n, c in names.items()}
    assert read(root) == want(root)  # not the files in deeper folders
    assert read(f"{root}/k=1/", root / "k=1/_x", f"file:{root}/k=1/.x") == want(root / "k=1")
    assert folders.holding_folders(str(tmp_path)) == [str(root), str(root / "k=1")]
    with pytest.raises(Exception, match="no such file or folder"):
        read(root / "K=1")


def test_scan_sources_exact_file_or_folder(spark):
    rows = [("/r/a.zip", 1, bytearray(b"a")), ("/r/b.txt", 0, bytearray()), ("/r/k=1/c.txt", 1, bytearray(b"c")),
            ("/r [x]/d.txt", 1, bytearray(b"d"))]
    files = spark.createDataFrame(rows, "source_path string, length bigint, content binary")
    assert sorted(r[0] for r in intake.scan_sources(files, "/r/").collect()) == ["/r/a.zip", "/r/b.txt"]
    assert [r[0] for r in intake.scan_sources(files, "/r/a.zip").collect()] == ["/r/a.zip"]
    assert [r[0] for r in intake.scan_sources(files, "/r [x]").collect()] == ["/r [x]/d.txt"]
    with pytest.raises(FileNotFoundError):
        intake.scan_sources(files, "/nowhere")
    top = spark.createDataFrame([("/a.txt", 1, bytearray(b"a")), ("/r/b.txt", 1, bytearray(b"b"))], files.schema)
    assert [r[0] for r in intake.scan_sources(top, "/").collect()] == ["/a.txt"]


def test_routing(spark):
    files = spark.createDataFrame([("/r/a.ZIP",), ("/r/s/b.txt",)], "source_path string")
    requests = spark.createDataFrame(
        [(1, "/r/a.ZIP"), (2, "/r/s/b.txt"), (3, "/r/s/"), (4, "/r"), (5, " /r/a.ZIP"), (6, "file:/r/a.ZIP"),
         (7, "\\r\\a.ZIP"), (8, "/r/s/b.txt/"), (9, "/r/a.ZIP")], "request_id bigint, path string")
    got = {r["request_id"]: (r["kind"], r["status"], r["reason"])
           for r in intake.route_sources(requests, files).collect()}
    assert got == {1: ("archive", "source", None), 2: ("file", "source", None),
                   3: ("directory", "ignored", "source_is_directory"), 4: ("directory", "ignored", "source_is_directory"),
                   5: ("missing", "error", "not_found"), 6: ("missing", "error", "not_found"),
                   7: ("missing", "error", "not_found"), 8: ("missing", "error", "not_found"),
                   9: ("archive", "source", None)}
