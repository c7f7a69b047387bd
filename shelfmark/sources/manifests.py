"""Manifest documents: writing, validating and flattening ``{package_id: [record, ...]}``.

Bodies are parsed with ``from_json`` into ``map<string, array<map<string,string>>>``:
the map keeps document order and lets a repeated key's later value win at the
earlier position, and string maps tell an absent key from a present null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MANIFEST_TYPE = "map<string, array<map<string, string>>>"


def _clean_body(body):
    return F.regexp_replace(body, "^﻿", "")


def parse_bodies(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed map), ``packages`` (its entries, keys deduplicated) and ``malformed``.

    A body is well formed when, after an optional leading BOM, it is one JSON object
    whose values are all arrays of objects and nothing but white space follows it.
    """
    body = _clean_body(F.col("body"))
    # Read as the only element of an array: anything before or after the object breaks the array.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{MANIFEST_TYPE}>", {"allowSingleQuotes": "false"})
    docs = docs.withColumn("_listed", listed)
    parsed = F.get("_listed", F.lit(0))
    framed = body.rlike(r"^\s*\{") & body.rlike(r"\}\s*\z") & (F.size("_listed") == 1)
    # A package that is null, or a record that is null, is not an array of objects.
    holes = F.exists(F.map_values(parsed), lambda v: v.isNull() | F.exists(v, lambda r: r.isNull()))
    malformed = parsed.isNull() | ~framed | F.coalesce(holes, F.lit(False))
    read = docs.withColumn("doc", F.when(~malformed, parsed)).withColumn("malformed", F.coalesce(malformed, F.lit(True)))
    keys = F.array_sort(F.transform(F.map_keys("doc"), lambda k, i: F.struct(k.alias("key"), i.alias("pos"))))
    read = read.withColumn("_keys", keys).withColumn("packages", package_entries(F.col("doc"), F.col("_keys")))
    return read.drop("_listed", "_keys")


def package_entries(doc, keys):
    """Entries ``(key, value)`` of a parsed manifest with each package key once.

    ``from_json`` keeps a key that occurs twice; as in a JSON object read into a dictionary,
    the later value wins and takes the position of the first occurrence.  ``keys`` holds the
    document's ``(key, pos)`` pairs in order, so equal keys lie side by side: the first and
    the last of each run give the position and the value.
    """
    other = lambda i, key: F.coalesce(F.get(keys, i)["key"] != key, F.lit(True))
    firsts = F.filter(keys, lambda k, i: other(i - 1, k["key"]))
    lasts = F.filter(keys, lambda k, i: other(i + 1, k["key"]))
    runs = F.array_sort(F.zip_with(firsts, lasts, lambda a, b: F.struct(a["pos"].alias("pos"), b["pos"].alias("last"), a["key"].alias("key"))))
    return F.transform(runs, lambda r: F.struct(r["key"].alias("key"), F.get(F.map_values(doc), r["last"]).alias("value")))


def _field(rec, key):
    """Value of ``key`` in a record; the last one where the key is repeated."""
    return F.element_at(F.filter(F.map_entries(rec), lambda e: e["key"] == key), -1)["value"]


def _record_fields(rec):
    def defaulted(key):
        # Absent keys of a record read as ''; an empty package (no record) stays all null.
        return (F.when(rec.isNull(), F.lit(None).cast("string"))
                .when(F.map_contains_key(rec, key), _field(rec, key)).otherwise(F.lit("")))

    def present(key):
        return F.when(F.map_contains_key(rec, key), _field(rec, key))

    return [
        present("upload").alias("upload"),
        present("name").alias("name"),
        defaulted("description").alias("description"),
        defaulted("format").alias("format"),
        defaulted("mimetype").alias("mimetype"),
        present("created").alias("created"),
        present("last_modified").alias("last_modified"),
    ]


def flatten(parsed: DataFrame) -> DataFrame:
    """One row per record of well-formed manifests, plus one all-null row per empty package.

    ``package_pos`` is the package's position in its document and ``record_pos`` counts
    records across packages in document order (null for an empty package).
    """
    # An inner explode would be filtered by the array's size first, with the whole parse written
    # into that filter; the outer one isn't.  Malformed manifests have no packages.
    pk = parsed.select("manifest_id", F.posexplode_outer("packages").alias("package_pos", "_pkg")).where(
        F.col("package_pos").isNotNull()).select(
        "manifest_id", "package_pos", F.col("_pkg.key").alias("package_id"), F.col("_pkg.value").alias("records"))
    before = Window.partitionBy("manifest_id").orderBy("package_pos").rowsBetween(Window.unboundedPreceding, -1)
    pk = pk.withColumn("_offset", F.coalesce(F.sum(F.size("records")).over(before), F.lit(0)))
    rows = pk.select("manifest_id", "package_pos", "package_id", "_offset",
                     F.posexplode_outer("records").alias("_pos", "_rec"))
    return rows.select(
        "manifest_id", "package_id", "package_pos",
        (F.col("_offset") + F.col("_pos")).cast("long").alias("record_pos"),
        *_record_fields(F.col("_rec")),
        F.col("_rec").alias("record"),
    )


def _fail_when(cond, message):
    """A filter condition that fails the job on the first row where ``cond`` holds.

    As a filter it is evaluated for every row, whichever columns later steps read.
    """
    return F.when(cond, F.raise_error(message)).otherwise(F.lit(True))


def read_manifest(docs: DataFrame, manifest_id: int | None = None) -> DataFrame:
    """Flatten manifests, failing the job on a malformed body or a record without upload."""
    if manifest_id is not None:
        docs = docs.where(F.col("manifest_id") == manifest_id)
    parsed = parse_bodies(docs)
    checked = parsed.where(_fail_when(
        F.col("malformed"), F.concat(F.lit("malformed manifest "), F.col("manifest_id").cast("string"))))
    flat = flatten(checked).where(_fail_when(
        F.col("record").isNotNull() & F.col("upload").isNull(),
        F.concat(F.lit("manifest record without upload in manifest "), F.col("manifest_id").cast("string"))))
    return flat.select(
        "manifest_id", "package_id", "record_pos", "upload",
        "name", "description", "format", "mimetype", "created", "last_modified",
    )


def well_formed_records(docs: DataFrame) -> DataFrame:
    """Records of all well-formed manifests (malformed ones are skipped, not fatal)."""
    return flatten(parse_bodies(docs))


def validate_manifests(docs: DataFrame) -> DataFrame:
    """Per manifest: problem (malformed, missing_upload or null), package and record counts."""
    parsed = parse_bodies(docs)
    recs = F.flatten(F.transform(F.col("packages"), lambda e: e["value"]))
    missing = F.exists(recs, lambda r: r["upload"].isNull())
    problem = F.when(F.col("malformed"), F.lit("malformed")).when(missing, F.lit("missing_upload"))
    keys = F.map_keys(F.col("doc"))
    return parsed.select(
        "manifest_id",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        F.size(F.col("packages")).cast("long").alias("packages"),
        F.size(recs).cast("long").alias("records"),
        F.coalesce(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(False)).alias("duplicate_keys"),
    ).withColumn("packages", F.when(~F.col("problem").eqNullSafe("malformed"), F.col("packages"))).withColumn(
        "records", F.when(~F.col("problem").eqNullSafe("malformed"), F.col("records")))


def latest_valid_manifest(docs: DataFrame) -> int | None:
    """Id of the newest manifest that passes :func:`validate_manifests`, else of the newest one."""
    report = validate_manifests(docs.select("manifest_id", "body"))
    row = report.agg(F.max(F.when(F.col("valid"), F.col("manifest_id"))).alias("v"),
                     F.max("manifest_id").alias("m")).first()
    return row["v"] if row["v"] is not None else row["m"]


def _json_string(col):
    """A JSON string literal of a string column."""
    arr = F.to_json(F.array(col))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def record_json(record):
    """One manifest record as JSON: ``mimetype`` kept when null, absent dates left out."""
    text = F.to_json(record, {"ignoreNullFields": "false"})
    return F.regexp_replace(F.regexp_replace(text, ',"created":null', ""), ',"last_modified":null', "")


def document_lines(records: DataFrame) -> DataFrame:
    """The lines of one manifest document ``{package_id: [record, ...]}`` with a sort key each.

    ``records`` has ``package_id``, ``entry_order`` and ``record`` (null for an empty package).
    Packages are in package id order and records in entry order.  Only per-package counts
    are aggregated; the records stay one row each.
    """
    spark = records.sparkSession
    recs = records.where(F.col("record").isNotNull())
    last = recs.groupBy("package_id").agg(F.max("entry_order").alias("_last"))
    packages = records.select("package_id").distinct().join(last, "package_id", "left")
    final_package = packages.agg(F.max("package_id")).first()[0]
    if final_package is None:
        return spark.createDataFrame([((0, "", 0, []), "{}")], "key struct<s:int,p:string,k:int,o:array<int>>, "
                                                             "value string")
    is_final = F.col("package_id") == F.lit(final_package)
    sep = F.when(is_final, F.lit("")).otherwise(F.lit(","))
    key = lambda section, kind, order: F.struct(F.lit(section).alias("s"), F.col("package_id").alias("p"),
                                                F.lit(kind).alias("k"), order.alias("o"))
    no_order = F.array().cast("array<int>")
    head = packages.select(
        key(1, 0, no_order).alias("key"),
        F.concat(F.lit("  "), _json_string(F.col("package_id")), F.lit(": ["),
                 F.when(F.col("_last").isNull(), F.concat(F.lit("]"), sep)).otherwise(F.lit(""))).alias("value"))
    tail = packages.where(F.col("_last").isNotNull()).select(
        key(1, 2, no_order).alias("key"), F.concat(F.lit("  ]"), sep).alias("value"))
    body = recs.join(last, "package_id").select(
        key(1, 1, F.col("entry_order")).alias("key"),
        F.concat(F.lit("    "), record_json(F.col("record")),
                 F.when(F.col("entry_order") == F.col("_last"), F.lit("")).otherwise(F.lit(","))).alias("value"))
    frame = spark.createDataFrame([((0, "", 0, []), "{"), ((2, "", 0, []), "}")],
                                  "key struct<s:int,p:string,k:int,o:array<int>>, value string")
    return frame.unionByName(head).unionByName(body).unionByName(tail)


def write_manifest_document(records: DataFrame, path: str) -> None:
    """Write one manifest document to folder ``path`` (overwriting) as ordered part files.

    The lines are range-partitioned and sorted by their key, so many tasks write the
    document at once and the concatenation of the part files in name order is the
    document; no task or row holds a whole package.
    """
    lines = document_lines(records)
    lines.repartitionByRange("key").sortWithinPartitions("key").select("value").write.mode("overwrite").text(path)


def write_manifest_lines(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """The scalable layout: JSON Lines, one ``{package_id, entry_order, record}`` object per record."""
    records.write.mode(mode).json(path)
