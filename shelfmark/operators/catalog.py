"""Set-based merges of manifest content into a catalogue snapshot.

Each "look up, then create or update" of a portal client becomes one keyed
join: the incoming side is reduced to one winner per key with ``max_by`` /
``min_by`` over an order struct, then full-outer joined with the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.slugs import slug



def record_order():
    """Order of manifest records: manifest id, then position in the document."""
    return F.struct("manifest_id", "record_pos")


def last_component(upload):
    """Last path component of a locator after turning ``\\`` into ``/``."""
    return F.substring_index(F.translate(upload, "\\", "/"), "/", -1)


def incoming_packages(records: DataFrame) -> DataFrame:
    """One row per package entry of each manifest: ``(manifest_id, package_pos, package_id, n, formats)``."""
    return records.groupBy("manifest_id", "package_pos", "package_id").agg(
        F.count("record").alias("n_records"),
        F.array_sort(F.collect_set("format")).alias("formats"),
    )


def package_rows(parsed: DataFrame) -> DataFrame:
    """One row per package entry of each well-formed parsed manifest, without any aggregation.

    ``(manifest_id, package_pos, package_id, n_records, formats)``: the record count and the
    sorted distinct non-null formats (an absent format counts as the empty string), computed
    from the entry's own array, so this also runs on a stream.
    """
    # Malformed manifests have no packages.  A filter before the explode, or an inner explode, would have
    # the whole parse written into it and done again for every package; a filter behind the outer one isn't.
    pk = parsed.select("manifest_id", F.posexplode_outer("packages").alias("package_pos", "_pkg")).where(
        F.col("package_pos").isNotNull())
    recs = F.col("_pkg.value")
    fmt = F.transform(recs, lambda r: F.when(F.map_contains_key(r, "format"), r["format"]).otherwise(F.lit("")))
    return pk.select(
        "manifest_id", "package_pos", F.col("_pkg.key").alias("package_id"),
        F.size(recs).cast("long").alias("n_records"),
        F.array_sort(F.array_distinct(F.filter(fmt, lambda f: f.isNotNull()))).alias("formats"),
    )


def latest_packages(rows: DataFrame) -> DataFrame:
    """Per package id, the entry of the latest manifest (then the later position)."""
    return rows.groupBy("package_id").agg(F.max_by(
        F.struct("manifest_id", "package_pos", "n_records", "formats"),
        F.struct("manifest_id", "package_pos")).alias("w")).select(
        "package_id", "w.manifest_id", "w.package_pos", "w.n_records", "w.formats")


def datasets_of_packages(latest: DataFrame) -> DataFrame:
    """Dataset rows of :func:`latest_packages`, as :func:`datasets_per_package` gives them."""
    return latest.select(
        "package_id",
        slug(F.col("package_id")).alias("name"),
        F.col("package_id").alias("title"),
        F.lit("").alias("notes"),
        slug(F.col("package_id")).alias("owner_org"),
        F.lit("dataset").alias("type"),
        F.col("n_records").cast("string").alias("resource_count"),
        F.when(F.col("n_records") > 0, F.array_join(F.col("formats"), ",")).alias("resource_formats"),
        "manifest_id", "package_pos",
    )


def datasets_per_package(records: DataFrame) -> DataFrame:
    """One dataset per package id; the entry of the latest manifest replaces earlier ones."""
    pk = incoming_packages(records)
    win = pk.groupBy("package_id").agg(F.max_by(F.struct("manifest_id", "package_pos", "n_records", "formats"),
                                                F.struct("manifest_id", "package_pos")).alias("w"))
    return win.select(
        "package_id",
        slug(F.col("package_id")).alias("name"),
        F.col("package_id").alias("title"),
        F.lit("").alias("notes"),
        slug(F.col("package_id")).alias("owner_org"),
        F.lit("dataset").alias("type"),
        F.col("w.n_records").cast("string").alias("resource_count"),
        F.when(F.col("w.n_records") > 0, F.array_join(F.col("w.formats"), ",")).alias("resource_formats"),
        F.col("w.manifest_id").alias("manifest_id"),
        F.col("w.package_pos").alias("package_pos"),
    )


def datasets_per_resource(records: DataFrame) -> DataFrame:
    """One dataset per record with an upload, carrying its description and format."""
    title = last_component(F.col("upload"))
    return records.where(F.col("upload").isNotNull()).select(
        "manifest_id", "record_pos",
        slug(title).alias("name"),
        title.alias("title"),
        F.col("description").alias("notes"),
        slug(F.col("package_id")).alias("owner_org"),
        F.lit("dataset").alias("type"),
        F.lit("1").alias("resource_count"),
        F.when(F.col("format") != "", F.col("format")).alias("resource_formats"),
    )


def merge_organizations(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Insert one organization per incoming package slug that is absent; never update."""
    incoming = records.select("manifest_id", "package_pos", "package_id").distinct().groupBy(
        slug(F.col("package_id")).alias("name")).agg(
        F.min_by("package_id", F.struct("manifest_id", "package_pos")).alias("title"))
    kept = existing.select("name", "title", "state", F.lit("kept").alias("action"))
    new = incoming.join(existing.select("name"), "name", "left_anti").select(
        "name", "title", F.lit("active").alias("state"), F.lit("inserted").alias("action"))
    return kept.unionByName(new)


def _extra(key: str, value):
    return F.struct(F.lit(key).alias("key"), value.alias("value"))


def dataset_extras(formats, count):
    """Dataset extras in portal order: ``resource_formats`` when present, then ``resource_count``."""
    entry = _extra
    return F.when(formats.isNotNull(), F.array(entry("resource_formats", formats), entry("resource_count", count))
                  ).otherwise(F.array(entry("resource_count", count)))


def merge_datasets(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert datasets by name: the last incoming row per name replaces all fields.

    ``incoming`` rows carry ``name, title, notes, owner_org, type, resource_formats,
    resource_count`` and the order columns ``manifest_id, package_pos``.
    """
    fields = ["title", "notes", "owner_org", "type", "resource_formats", "resource_count"]
    win = incoming.groupBy("name").agg(
        F.max_by(F.struct(*fields), F.struct("manifest_id", "package_pos")).alias("w"),
        F.count(F.lit(1)).alias("collisions"),
    )
    ex = existing.select("name", F.lit(True).alias("_exists"), "title", "notes", "owner_org", "type", "extras")
    joined = ex.join(win, "name", "full_outer")
    is_in = F.col("w").isNotNull()
    return joined.select(
        "name",
        F.when(is_in, F.col("w.title")).otherwise(F.col("title")).alias("title"),
        F.when(is_in, F.col("w.notes")).otherwise(F.col("notes")).alias("notes"),
        F.when(is_in, F.col("w.owner_org")).otherwise(F.col("owner_org")).alias("owner_org"),
        F.when(is_in, F.col("w.type")).otherwise(F.col("type")).alias("type"),
        F.when(is_in, dataset_extras(F.col("w.resource_formats"), F.col("w.resource_count")))
        .otherwise(F.col("extras")).alias("extras"),
        F.when(~is_in, F.lit("kept")).when(F.col("_exists"), F.lit("updated")).otherwise(F.lit("inserted"))
        .alias("action"),
        F.coalesce(F.col("collisions"), F.lit(0)).cast("long").alias("collisions"),
    )


def incoming_resources(records: DataFrame) -> DataFrame:
    """Records with an upload keyed by ``(dataset, name)`` slugs, in manifest then record order."""
    return records.where(F.col("upload").isNotNull()).select(
        "manifest_id", "record_pos", "package_id", "upload", "format", "mimetype",
        slug(F.col("package_id")).alias("dataset"),
        slug(last_component(F.col("upload"))).alias("name"),
    )


def resource_winners(incoming: DataFrame) -> DataFrame:
    """Per ``(dataset, name)`` the last incoming record and the number of records of the key.

    Works on slim rows (no bytes), so only the winners need their content fetched.
    """
    key = ["dataset", "name"]
    return incoming.groupBy(*key).agg(
        F.max_by(F.struct("manifest_id", "record_pos", "format", "mimetype", "upload"), record_order()).alias("w"),
        F.count(F.lit(1)).alias("collisions"),
    ).select(*key, "w.manifest_id", "w.record_pos", "w.format", "w.mimetype", "w.upload",
             F.col("collisions").cast("long").alias("collisions"))


def merge_resources(existing: DataFrame, winners: DataFrame, stored: bool = False,
                    keys: DataFrame | None = None) -> DataFrame:
    """Upsert resources by ``(dataset, name)`` with one winning incoming row per key.

    ``winners`` carries ``dataset, name, format, mimetype, upload, content, collisions`` (see
    :func:`resource_winners`).  ``keys`` holds the same keys without the bytes; given apart, the
    bytes are fetched once.  An updated key keeps its smallest existing ``resource_id``; other
    existing rows of that key are removed.  With ``stored``, rows are as the portal stores them:
    new resources get an unused id, and ``size`` and ``last_modified`` are kept or set.
    """
    key = ["dataset", "name"]
    facts = [F.length("content").cast("long").alias("size"), F.col("last_modified")] if stored else []
    kept = existing.join((winners if keys is None else keys).select(*key), key, "left_anti").select(
        "resource_id", *key, "format", "mimetype", "locator", "content", *facts,
        F.lit("kept").alias("action"), F.lit(0).cast("long").alias("collisions"))
    first_ids = existing.groupBy(*key).agg(F.min("resource_id").alias("resource_id"))
    merged = winners.join(first_ids, key, "left").select(
        "resource_id", *key, "format", "mimetype", F.col("upload").alias("locator"), "content",
        F.when(F.col("resource_id").isNotNull(), F.lit("updated")).otherwise(F.lit("inserted")).alias("action"),
        F.col("collisions").cast("long"),
    )
    if stored:
        top = existing.agg(F.coalesce(F.max("resource_id"), F.lit(0))).first()[0]
        new_id = F.lit(top + 1) + F.monotonically_increasing_id()
        merged = merged.withColumn("resource_id", F.coalesce("resource_id", new_id)).withColumn(
            "size", F.length("content").cast("long")).withColumn("last_modified", F.current_timestamp())
    return kept.unionByName(merged)


def stamped(merged: DataFrame, existing: DataFrame, column: str, renewed: bool) -> DataFrame:
    """``merged`` with the time in ``column`` of ``existing`` rows; new (and ``renewed`` updated) rows get the current time."""
    times = existing.select("name", F.col(column).alias("_time"))
    old = F.when(F.lit(not renewed) | (F.col("action") == "kept"), F.col("_time"))
    return merged.join(times, "name", "left").withColumn(column, F.coalesce(old, F.current_timestamp())).drop("_time")


def purge_catalog(organizations: DataFrame, datasets: DataFrame, resources: DataFrame, orgs):
    """Cascading delete: ``(removed, organizations, datasets, resources)`` after removing ``orgs``.

    ``orgs`` is a list of organization names or a DataFrame with a ``name`` column.
    """
    spark = organizations.sparkSession
    if isinstance(orgs, DataFrame):
        chosen = orgs.select("name").distinct()
    else:
        chosen = spark.createDataFrame([(o,) for o in orgs], "name string").distinct()
    gone_orgs = organizations.join(chosen, "name", "left_semi")
    gone_ds = datasets.join(chosen.withColumnRenamed("name", "owner_org"), "owner_org", "left_semi")
    gone_res = resources.join(gone_ds.select(F.col("name").alias("dataset")), "dataset", "left_semi")
    removed = (
        gone_orgs.select(F.lit("organization").alias("kind"), F.col("name").alias("object_key"))
        .unionByName(gone_ds.select(F.lit("dataset").alias("kind"), F.col("name").alias("object_key")))
        .unionByName(gone_res.select(F.lit("resource").alias("kind"),
                                     F.col("resource_id").cast("string").alias("object_key")))
    )
    left_orgs = organizations.join(chosen, "name", "left_anti")
    left_ds = datasets.join(chosen.withColumnRenamed("name", "owner_org"), "owner_org", "left_anti")
    left_res = resources.join(gone_ds.select(F.col("name").alias("dataset")), "dataset", "left_anti")
    return removed, left_orgs, left_ds, left_res
