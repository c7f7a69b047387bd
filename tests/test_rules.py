"""Rule vectors of the name, path, description, format, timestamp, language and slug rules.

Each vector is checked against the Column expression; the rules the archive walker needs
in Python are also checked against their Python mirror.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfmark.config import DEFAULT_RULES
from shelfmark.functions import descriptions, formats, language, names, paths, pyrules, slugs, timestamps


def evaluate(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


PACKAGE_ID = [("a.zip", "a"), ("data.v1.zip", "data.v1"), (".hidden", ".hidden"), ("plain", "plain"), ("a.", "a"),
              ("/in/k=1/x y.ZIP", "x y")]
FILENAME = [("a/b/c.txt", "c.txt"), ("a\\b.txt", "b.txt"), ("dir/", ""), ("\t x.txt ", "x.txt"), (None, "")]
UPLOAD = [("C:\\p\\MetaData\\document\\a.zip!/b.pdf", ".\\document\\a.zip!/b.pdf"),
          ("/p/MetaData/a.zip", "/p/MetaData/a.zip")]
UNSAFE = [("../a", True), ("a\\..\\b", True), ("/etc/a", True), ("C:\\a", True), ("a/../", True),
          ("C:a", False), ("a..b/c", False), ("./a", False), ("", False), ("C:/a\nb", True), ("  ", False)]
IGNORE = [("", "blank_name"), ("x.GDB/a.pdf", "geodatabase"), ("x.gdb\\a.pdf", None), ("d/~$a.docx", "prefix"),
          ("__MACOSX/._a.pdf", "prefix"), ("~d/a.pdf", None), ("d/GDB", "filename"), ("gdb.txt", None),
          ("Thumbs.db", "extension"), ("a.SHP", "extension"), ("a.shp.xml", None), (".DS_Store", None),
          ("a.DS_Store", "extension"), ("a.", None), ("dir/", "blank_name"), ("b.gdb", "geodatabase")]
NAME = [("microsoft word - Field_plan  v2", "Field plan v2"), ("___", "___"),
        ("Microsoft Word - ", "Microsoft Word -"), ("Adobe Acrobat - Microsoft Word - x", "Microsoft Word - x"),
        ("  ", "f.txt"), (None, "f.txt")]
DESCRIPTION = [
    (("A  valid description.", None), "A valid description"),
    (("too short", "Body text of the file."), "Body text of the file"),
    (("bad _x000d_ marker", None), "No description available for: f.txt"),
    (("a" * 200 + " " + "b" * 100, None), "a" * 200),
    (("a" * 247 + " " + "b" * 100, None), "a" * 247),
    (("a" * 248 + " " + "b" * 100, None), "a" * 125),
    (("a" * 1001, "b" * 11), "b" * 11),
    (("-" * 12, "b" * 11), "b" * 11),
    ((None, "a" * 300), "a" * 250),
    ((None, "a" * 247 + ",; " + "b" * 50), "a" * 247 + "..."),
    ((None, "a" * 248 + ", " + "b" * 50), "a" * 248),
    ((None, "a" * 10), "No description available for: f.txt"),
    ((None, "Één kopje café"), "n kopje caf"),
]
FORMAT = [("text/plain; charset=UTF-8", "TXT"), ("Application/PDF", "PDF"), ("application/x-sqlite3", "GPKG"),
          ("image/svg+xml", "SVGXML"), ("application/octet-stream", "OCTETSTREAM"), ("x-y", "X-Y"), (None, "Unknown"),
          ("  ", "Unknown")]
TIMESTAMP = [("2021-03-04T05:06:07+02:00", "2021-03-04T03:06:07Z"),
             ("2021-03-04T05:06:07+01:00[Europe/Amsterdam]", "2021-03-04T04:06:07Z"),
             ("2021-03-04T05:06Z", "2021-03-04T05:06:00Z"), ("2021-03-04t05:06:07z", "2021-03-04T05:06:07Z"),
             ("2021-03-04T05:06:07.5", "2021-03-04T05:06:07.500Z"),
             ("2021-03-04T05:06:07.1234Z", "2021-03-04T05:06:07.123400Z"),
             ("2021-03-04", "2021-03-04T00:00:00Z"), ("2021", None), ("2021-03-04 05:06:07", None),
             (" 2021-03-04", None), ("2021-02-30", None), ("", None), (None, None),
             ("2021-03-04T05:06:07.123456789Z", "2021-03-04T05:06:07.123456Z")]
LANGUAGE_URI = [("nl", "NLD"), ("EN-gb", "ENG"), ("pt", "UND"), ("und", "UND"), (None, None)]
SLUG = [("Field Plan 2021.PDF", "field-plan-2021"), ("a - b.txt", "a---b"), ("data.v1", "data"),
        ("a.tar.gz", "a-tar"), ("café_1.txt", "caf-_1"), (".hidden", "hidden"), ("###.txt", "item"),
        ("a" * 100, "a" * 100), ("x/y\\Report.pdf", "report")]


def check(spark, fn, vectors):
    got = evaluate(spark, fn, [v for v, _ in vectors])
    assert got == [e for _, e in vectors]


def test_package_id(spark):
    check(spark, paths.package_id, PACKAGE_ID)


def test_file_name(spark):
    check(spark, paths.file_name, FILENAME)
    assert [pyrules.file_name(v) for v, _ in FILENAME] == [e for _, e in FILENAME]


def test_upload_path(spark):
    check(spark, paths.upload_path, UPLOAD)


def test_unsafe_paths(spark):
    check(spark, paths.is_unsafe_path, UNSAFE)
    assert [pyrules.is_unsafe_path(v) for v, _ in UNSAFE] == [e for _, e in UNSAFE]


def test_relevance(spark):
    check(spark, paths.relevance_reason, IGNORE)
    assert [pyrules.relevance_reason(v) for v, _ in IGNORE] == [e for _, e in IGNORE]


def test_names(spark):
    check(spark, lambda c: names.resource_name(c, F.lit("f.txt")), NAME)


def test_descriptions(spark):
    df = spark.createDataFrame([(i, d, t) for i, ((d, t), _) in enumerate(DESCRIPTION)], "i int, d string, t string")
    got = [r[0] for r in df.orderBy("i").select(
        descriptions.derive_description(F.col("d"), F.col("t"), F.lit("f.txt"))["description"]).collect()]
    assert got == [e for _, e in DESCRIPTION]


def test_description_validity(spark):
    vectors = [("short", "too_short"), ("x" * 1001, "too_long"), ("a _x000d_ marker here", "placeholder_marker"),
               ("  Untitled  ", "too_short"), ("A good description", None), ("   ", "too_short")]
    check(spark, descriptions.description_problem, vectors)


def test_formats(spark):
    check(spark, lambda c: formats.format_code(formats.bare_mimetype(c)), FORMAT)


def test_timestamps(spark):
    check(spark, lambda c: timestamps.iso_instant_string(timestamps.parse_iso_instant(c)), TIMESTAMP)


def test_local_timestamps_use_the_zone(spark):
    got = evaluate(spark, lambda c: timestamps.iso_instant_string(timestamps.parse_iso_instant(c, "Europe/Amsterdam")),
                   ["2021-03-04T05:06:07", "2021-03-04T05:06:07Z"])
    assert got == ["2021-03-04T04:06:07Z", "2021-03-04T05:06:07Z"]


def test_language_uris(spark):
    prefix = "http://publications.europa.eu/resource/authority/language/"
    check(spark, language.language_uri, [(v, prefix + e if e else None) for v, e in LANGUAGE_URI])


def test_slugs(spark):
    check(spark, slugs.slug, SLUG)
    long = evaluate(spark, slugs.slug, ["a" * 101])[0]
    assert long == "a" * 93 + "-b48cdc"


@pytest.mark.parametrize("value", ["-" * 120, "a-" * 60, "x" * 93 + "-" * 20])
def test_long_slugs_are_bounded(spark, value):
    got = evaluate(spark, slugs.slug, [value])[0]
    assert len(got) <= 100 and not got.startswith("-")


def test_text_head_reads_on_only_through_white_space(spark):
    texts = ["", " \t", "short  text\n", "word " * 400, "a" + " " * 5000 + "b" * 400, "\x01\n" + "é😀\t" * 900, "x" + "\n" * 3000 + "y \x02"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    heads = df.orderBy("i").select(descriptions.text_head(F.col("t")))
    trim = "".join(map(chr, range(0x21)))
    assert [r[0] for r in heads.collect()] == [re.sub(r"\s+", " ", t.strip(trim), flags=re.A)[:DEFAULT_RULES.description_length + 1] for t in texts]
    # White space is first collapsed in a beginning of bounded length.
    assert f"1, {4 * (DEFAULT_RULES.description_length + 1)})" in heads._jdf.queryExecution().optimizedPlan().toString()


def test_snippets_are_stripped_once(spark):
    df = spark.createDataFrame([(None, "Some text, long enough.", 23), (None, "...", 3), ("A valid embedded description", "", 0)], "d string, head string, chars int")
    found = df.select(descriptions.derive_description_from_head(F.col("d"), F.col("head"), F.col("chars"), F.lit("f.txt")).alias("x")).select("x.*")
    assert [r["tier"] for r in found.collect()] == [2, 3, 1]
    struct = df.select(descriptions.derive_description_from_head(F.col("d"), F.col("head"), F.col("chars"), F.lit("f.txt")))
    assert struct._jdf.queryExecution().analyzed().toString().count("regexp_replace(substring(head#") == 1
