"""The upload job: manifests to organizations, datasets and resources of a catalogue snapshot.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
produce a new snapshot write it, one Parquet folder per table, to ``snapshot_dir``,
else to a new folder inside the session's ``shelfmark.snapshot.dir``, else to a new
folder under the session's checkpoint folder; the returned DataFrame reads what was
written.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.slugs import slug
from shelfmark.operators import catalog, fetch
from shelfmark.sources import manifests
from shelfmark.sources.tables import read_table
from shelfmark.session import materialize, work_dir

#: Bytes of intake files in one bucket of a stored intake, which one task reads.
INTAKE_BUCKET_BYTES = 256 * 1024 * 1024

# Reference SQL (DuckDB): datasets without a live organization, resources without a dataset.
PORTAL_ORPHANS_SQL = """
WITH org_state AS (
  SELECT name, bool_or(state <> 'deleted') AS has_live FROM portal_organizations GROUP BY name)
SELECT 'dataset' AS kind, d.name AS object_key, d.owner_org AS ref,
       CASE WHEN o.name IS NULL THEN 'missing_org' ELSE 'deleted_org' END AS problem
FROM portal_datasets d LEFT JOIN org_state o ON o.name = d.owner_org
WHERE o.name IS NULL OR NOT o.has_live
UNION ALL
SELECT 'resource', CAST(r.resource_id AS VARCHAR), r.dataset, 'missing_dataset'
FROM portal_resources r WHERE r.dataset NOT IN (SELECT name FROM portal_datasets)
"""

# Reference SQL: resource names stored more than once in one dataset.
DUPLICATE_PORTAL_RESOURCES_SQL = """
SELECT dataset, name, count(*) AS copies, list_sort(list(resource_id)) AS resource_ids,
       count(DISTINCT content) AS distinct_contents, max(last_modified) AS latest
FROM portal_resources GROUP BY dataset, name HAVING count(*) > 1
"""

# Reference SQL: datasets whose recorded resource count differs from the stored resources.
PORTAL_COUNT_DRIFT_SQL = """
WITH recorded AS (
  SELECT name, list_filter(extras, lambda e: e.key = 'resource_count')[1].value AS v FROM portal_datasets),
stored AS (SELECT dataset, count(*) AS n FROM portal_resources GROUP BY dataset),
joined AS (
  SELECT r.name,
         CASE WHEN regexp_full_match(r.v, '[+-]?[0-9]{1,18}') THEN CAST(r.v AS BIGINT) END AS recorded,
         coalesce(s.n, 0) AS stored
  FROM recorded r LEFT JOIN stored s ON s.dataset = r.name)
SELECT name, recorded, stored FROM joined WHERE recorded IS NULL OR recorded <> stored
"""

# Reference SQL: objects removed by purging the organizations marked deleted (the default).
PURGED_OBJECTS_SQL = """
WITH chosen AS (SELECT DISTINCT name FROM portal_organizations WHERE state = 'deleted'),
gone_ds AS (SELECT name FROM portal_datasets WHERE owner_org IN (SELECT name FROM chosen))
SELECT 'organization' AS kind, name AS object_key FROM portal_organizations WHERE name IN (SELECT name FROM chosen)
UNION ALL SELECT 'dataset', name FROM gone_ds
UNION ALL SELECT 'resource', CAST(resource_id AS VARCHAR) FROM portal_resources
WHERE dataset IN (SELECT name FROM gone_ds)
"""



def new_snapshot_dir(spark: SparkSession, snapshot_dir: str | None, job: str = "snapshot") -> str:
    """Where a job writes its new snapshot: the argument, the session's ``shelfmark.snapshot.dir``
    (a new folder inside it per job), or a new folder under the session's checkpoint folder."""
    if snapshot_dir:
        return snapshot_dir
    base = spark.conf.get("shelfmark.snapshot.dir", None)
    if base:
        import uuid

        return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex}"
    return work_dir(spark, job)


def _write(df: DataFrame, snapshot_dir: str, name: str) -> DataFrame:
    """Write one snapshot table and continue from what was written (the lineage stops there)."""
    path = f"{snapshot_dir.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifest_docs", "manifest_id", "body")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifests.well_formed_records(_docs(spark, tables_dir))


def _sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_files", "source_path", "content")


def read_manifest(spark: SparkSession, tables_dir: str, manifest_id: int | None = None) -> DataFrame:
    """Flatten one manifest; fails if it is malformed or a record lacks its upload.

    ``manifest_id`` defaults to the newest manifest that passes validation, so a routine
    read picks the latest upload-ready document; naming a broken one fails the job.
    """
    docs = _docs(spark, tables_dir)
    if manifest_id is None:
        manifest_id = manifests.latest_valid_manifest(docs)
    return manifests.read_manifest(docs, manifest_id)


def validate_manifests(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Check every manifest; invalid ones are written to a quarantine table with their problem.

    ``quarantine_dir`` (default: a new folder under the session's checkpoint folder) receives
    ``report`` (one row per manifest) and ``quarantine`` (the invalid manifests' rows).
    """
    out = new_snapshot_dir(spark, quarantine_dir, "quarantine")
    docs = read_table(spark, tables_dir, "manifest_docs")
    report = _write(manifests.validate_manifests(docs), out, "report")
    bad = docs.join(report.where(~F.col("valid")).select("manifest_id", "problem"), "manifest_id")
    _write(bad, out, "quarantine")
    return report


def datasets_per_package(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dataset per manifest package."""
    return catalog.datasets_per_package(_records(spark, tables_dir)).drop("manifest_id", "package_pos")


def datasets_per_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dataset per manifest record."""
    return catalog.datasets_per_resource(_records(spark, tables_dir))


def _fetched_uploads(records: DataFrame, sources: DataFrame) -> DataFrame:
    got = fetch.fetch_records(records.where(F.col("upload").isNotNull()), sources)
    return got.select("manifest_id", "record_pos", "upload", "content",
                      F.when(F.col("reason").isNotNull(), F.lit("not_found")).alias("error_code"))


def fetch_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every manifest record's locator, or ``not_found``."""
    return _fetched_uploads(_records(spark, tables_dir), _sources(spark, tables_dir))


def fetch_from_stored_intake(spark: SparkSession, tables_dir: str, intake_table: str | None = None) -> DataFrame:
    """What :func:`fetch_content` returns, without moving an archive.

    The intake is read from ``intake_table``, which holds it in buckets by path; it is stored there
    first if there is no such table.  For regular publishing name one: later fetches find it and
    shuffle only their requests.  The default is a new table in the session's checkpoint folder.
    """
    table = intake_table or f"intake_{uuid4().hex}"
    if spark.catalog.tableExists(table):
        stored = spark.table(table)
    else:
        weight = read_table(spark, tables_dir, "source_files", "length").agg(F.sum("length")).first()[0] or 0
        buckets = max(spark.sparkContext.defaultParallelism, -(-weight // INTAKE_BUCKET_BYTES))
        stored = fetch.store_by_path(_sources(spark, tables_dir), table, buckets, None if intake_table else work_dir(spark, table))
    return _fetched_uploads(_records(spark, tables_dir), stored)


def unresolved_locators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest records whose bytes cannot be found, with the first failing step."""
    recs = _records(spark, tables_dir).where(F.col("upload").isNotNull())
    got = fetch.fetch_records(recs, _sources(spark, tables_dir))
    return got.where(F.col("reason").isNotNull()).select("manifest_id", "record_pos", "upload", "reason", "depth")


def merge_organizations(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Organizations after inserting the absent package slugs."""
    merged = catalog.merge_organizations(read_table(spark, tables_dir, "portal_organizations"),
                                         _records(spark, tables_dir))
    return _write(merged, new_snapshot_dir(spark, snapshot_dir, "organizations"), "organizations")


def _incoming_package_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.datasets_per_package(_records(spark, tables_dir))


def merge_datasets(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Datasets after upserting one dataset per manifest package, written as a new snapshot table.

    Resources are not touched: earlier resources of an updated dataset stay in the
    resources table, whatever the update carries.
    """
    merged = catalog.merge_datasets(read_table(spark, tables_dir, "portal_datasets"),
                                    _incoming_package_datasets(spark, tables_dir))
    return _write(merged, new_snapshot_dir(spark, snapshot_dir, "datasets"), "datasets")


def _winners(incoming: DataFrame) -> DataFrame:
    """The last record per resource key, staged without bytes: merges and the fetch both read it."""
    return materialize(catalog.resource_winners(incoming), "winners")


def _fetched(spark: SparkSession, tables_dir: str, winners: DataFrame) -> DataFrame:
    """The winners with their bytes."""
    got = fetch.fetch_records(winners, _sources(spark, tables_dir))
    return got.select("dataset", "name", "manifest_id", "record_pos", "format", "mimetype", "upload", "content",
                      "collisions")


def merge_resources(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Resources after upserting every manifest record with its fetched bytes."""
    winners = _winners(catalog.incoming_resources(_records(spark, tables_dir)))
    merged = catalog.merge_resources(read_table(spark, tables_dir, "portal_resources"),
                                     _fetched(spark, tables_dir, winners), keys=winners)
    return _write(merged, new_snapshot_dir(spark, snapshot_dir, "resources"), "resources")


def _default_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    orgs = read_table(spark, tables_dir, "portal_organizations", "name", "state")
    return orgs.where(F.col("state") == "deleted").select("name")


def purge_catalog(spark: SparkSession, tables_dir: str, orgs=None,
                  snapshot_dir: str | None = None) -> DataFrame:
    """Removed objects of a cascading delete of ``orgs`` (default: organizations marked deleted)."""
    if orgs is None:
        orgs = _default_purge(spark, tables_dir)
    removed, o, d, r = catalog.purge_catalog(
        read_table(spark, tables_dir, "portal_organizations"), read_table(spark, tables_dir, "portal_datasets"),
        read_table(spark, tables_dir, "portal_resources"), orgs)
    out = new_snapshot_dir(spark, snapshot_dir, "purge")
    _write(o, out, "organizations")
    _write(d, out, "datasets")
    _write(r, out, "resources")
    return removed


def store(datasets: DataFrame, records: DataFrame, resources: DataFrame, keys: DataFrame, portal: tuple, out: str) -> tuple:
    """Merge organizations, then datasets, then resources into ``portal`` and write all three to ``out``."""
    orgs, dss, res = portal
    merged_orgs = catalog.stamped(catalog.merge_organizations(orgs, records), orgs, "created_at", renewed=False)
    merged_ds = catalog.stamped(catalog.merge_datasets(dss, datasets), dss, "metadata_modified", renewed=True)
    return (_write(merged_orgs, out, "organizations"), _write(merged_ds, out, "datasets"),
            _write(catalog.merge_resources(res, resources, stored=True, keys=keys), out, "resources"))


def portal_tables(spark: SparkSession, tables_dir: str, *given: DataFrame | None) -> tuple:
    """Organizations, datasets and resources: those given, else the snapshot in ``tables_dir``."""
    names = ("portal_organizations", "portal_datasets", "portal_resources")
    return tuple(read_table(spark, tables_dir, name) if table is None else table for name, table in zip(names, given, strict=True))


def publish(spark: SparkSession, tables_dir: str, layout: str = "package", snapshot_dir: str | None = None,
            organizations: DataFrame | None = None, datasets: DataFrame | None = None,
            resources: DataFrame | None = None) -> DataFrame:
    """Store organizations, then datasets, then resources with their bytes; returns an action summary.

    ``layout`` is ``package`` (one dataset per package) or ``resource`` (one dataset per
    record).  Existing tables default to the snapshot in ``tables_dir``.  The new snapshot's tables
    have all the portal's columns, so they can be the existing tables of the next publish; the
    column ``action`` tells what this one did.
    """
    # Flattened once: the three merges and the fetch all read the records.
    recs = materialize(_records(spark, tables_dir), "manifest-records")
    inc_res = catalog.incoming_resources(recs)
    if layout == "package":
        incoming = catalog.datasets_per_package(recs)
    elif layout == "resource":
        incoming = catalog.datasets_per_resource(recs).withColumn("package_pos", F.col("record_pos"))
        inc_res = inc_res.withColumn("dataset", slug(catalog.last_component(F.col("upload"))))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    winners = _winners(inc_res)
    stored = store(incoming, recs, _fetched(spark, tables_dir, winners), winners,
                    portal_tables(spark, tables_dir, organizations, datasets, resources),
                    new_snapshot_dir(spark, snapshot_dir, f"publish-{layout}"))
    counts = [table.groupBy("action").count().select(F.lit(kind).alias("kind"), "action", "count")
              for kind, table in zip(("organization", "dataset", "resource"), stored, strict=True)]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def publish_successive_manifests(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None,
                                 organizations: DataFrame | None = None, datasets: DataFrame | None = None,
                                 resources: DataFrame | None = None) -> DataFrame:
    """Publish manifest after manifest; per upload and object, whether it was inserted, updated or kept.

    No upload removes a key, so an upload inserts exactly the keys that neither the portal nor an
    earlier manifest has: all uploads are one plan, by each key's first appearance.  The snapshot
    they leave is that of one merge of all records, in which the last manifest wins.  It is written
    to ``snapshot_dir`` with ``uploads`` (the rows returned) and ``skipped_manifests`` (malformed).
    """
    out = new_snapshot_dir(spark, snapshot_dir, "successive")
    parsed = materialize(manifests.parse_bodies(_docs(spark, tables_dir)).select("manifest_id", "malformed", "packages"), "manifests")
    _write(parsed.where("malformed").select("manifest_id"), out, "skipped_manifests")
    recs = materialize(manifests.flatten(parsed), "manifest-records")
    portal = portal_tables(spark, tables_dir, organizations, datasets, resources)
    incoming = catalog.incoming_resources(recs)
    path = F.concat("dataset", F.lit("/"), "name")

    def keys(kind: str, table: DataFrame, key) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), key.alias("object_key"))

    package = slug(F.col("package_id"))
    named = recs.select("manifest_id", F.explode(F.array(
        F.struct(F.lit("organization").alias("kind"), package.alias("object_key")),
        F.struct(F.lit("dataset").alias("kind"), package.alias("object_key")))).alias("o")).select("manifest_id", "o.*")
    named = named.unionByName(incoming.select("manifest_id", F.lit("resource").alias("kind"), path.alias("object_key"))).distinct()
    stored = keys("organization", portal[0], F.col("name")).unionByName(keys("dataset", portal[1], F.col("name"))).unionByName(
        keys("resource", portal[2], path)).distinct().withColumn("stored", F.lit(True))
    first = named.groupBy("kind", "object_key").agg(F.min("manifest_id").alias("first")).join(stored, ["kind", "object_key"], "left")
    again = F.when(F.col("kind") == "organization", F.lit("kept")).otherwise(F.lit("updated"))
    uploads = _write(named.join(first, ["kind", "object_key"]).select(
        "manifest_id", "kind", "object_key",
        F.when(F.col("stored").isNull() & (F.col("manifest_id") == F.col("first")), F.lit("inserted")).otherwise(again).alias("action")),
        out, "uploads")
    winners = _winners(incoming)
    store(catalog.datasets_per_package(recs), recs, _fetched(spark, tables_dir, winners), winners, portal, out)
    return uploads


def publish_catalog(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None,
                    layout: str = "package") -> DataFrame:
    """Publish all manifests into a new snapshot, one dataset per package or per ``resource``."""
    return publish(spark, tables_dir, layout, snapshot_dir)


def publish_manifests(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Whole upload job, one dataset per package."""
    return publish(spark, tables_dir, "package", snapshot_dir)


def publish_manifests_per_resource(spark: SparkSession, tables_dir: str,
                                   snapshot_dir: str | None = None) -> DataFrame:
    """Whole upload job, one dataset per manifest record."""
    return publish(spark, tables_dir, "resource", snapshot_dir)


def reload_catalog(spark: SparkSession, tables_dir: str, orgs=None,
                   snapshot_dir: str | None = None) -> DataFrame:
    """Purge ``orgs`` (default: the organizations the manifests publish), then publish again."""
    recs = _records(spark, tables_dir)
    if orgs is None:
        orgs = recs.select(slug(F.col("package_id")).alias("name")).distinct()
    _removed, o, d, r = catalog.purge_catalog(
        read_table(spark, tables_dir, "portal_organizations"), read_table(spark, tables_dir, "portal_datasets"),
        read_table(spark, tables_dir, "portal_resources"), orgs)
    return publish(spark, tables_dir, "package", snapshot_dir, o, d, r)


def catalog_diff_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incoming dataset and resource key: would publishing insert, update or leave it unchanged."""
    recs = _records(spark, tables_dir)
    inc_ds = catalog.datasets_per_package(recs)
    win_ds = inc_ds.groupBy("name").agg(F.max_by(
        F.struct("title", "notes", "owner_org", "type", "resource_formats", "resource_count"),
        F.struct("manifest_id", "package_pos")).alias("w"))
    portal_ds = read_table(spark, tables_dir, "portal_datasets", "name", "title", "notes", "owner_org", "type",
                           "extras")
    ds = win_ds.join(portal_ds.withColumn("_e", F.lit(True)), "name", "left")
    same_ds = (
        F.col("title").eqNullSafe(F.col("w.title")) & F.col("notes").eqNullSafe(F.col("w.notes"))
        & F.col("owner_org").eqNullSafe(F.col("w.owner_org")) & F.col("type").eqNullSafe(F.col("w.type"))
        & F.col("extras").eqNullSafe(catalog.dataset_extras(F.col("w.resource_formats"), F.col("w.resource_count")))
    )
    ds_rows = ds.select(F.lit("dataset").alias("kind"), F.col("name").alias("object_key"),
                        F.when(F.col("_e").isNull(), F.lit("inserted")).when(same_ds, F.lit("unchanged"))
                        .otherwise(F.lit("updated")).alias("action"))
    # Bytes are compared by digest, so neither side shuffles content.
    win = _fetched(spark, tables_dir, catalog.resource_winners(catalog.incoming_resources(recs))).select(
        "dataset", "name", F.struct("format", "mimetype", F.col("upload").alias("locator"),
                                    F.sha2("content", 256).alias("digest")).alias("w"))
    portal = read_table(spark, tables_dir, "portal_resources", "resource_id", "dataset", "name", "format",
                        "mimetype", "locator", "content")
    first = portal.groupBy("dataset", "name").agg(F.min_by(
        F.struct("format", "mimetype", "locator", F.sha2("content", 256).alias("digest")),
        F.col("resource_id")).alias("p"))
    rs = win.join(first, ["dataset", "name"], "left")
    same = (F.col("p.format").eqNullSafe(F.col("w.format")) & F.col("p.mimetype").eqNullSafe(F.col("w.mimetype"))
            & F.col("p.locator").eqNullSafe(F.col("w.locator")) & F.col("p.digest").eqNullSafe(F.col("w.digest")))
    rs_rows = rs.select(F.lit("resource").alias("kind"), F.concat("dataset", F.lit("/"), "name").alias("object_key"),
                        F.when(F.col("p").isNull(), F.lit("inserted")).when(same, F.lit("unchanged"))
                        .otherwise(F.lit("updated")).alias("action"))
    return ds_rows.unionByName(rs_rows)


def stale_portal_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portal resources of published datasets that no manifest record carries any more."""
    inc = catalog.incoming_resources(_records(spark, tables_dir)).select("dataset", "name")
    portal = read_table(spark, tables_dir, "portal_resources", "resource_id", "dataset", "name", "last_modified")
    in_ds = portal.join(inc.select("dataset").distinct(), "dataset", "left_semi")
    return in_ds.join(inc.distinct(), ["dataset", "name"], "left_anti").select(
        "resource_id", "dataset", "name", "last_modified")


def portal_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets whose organization is missing or deleted, and resources whose dataset is missing."""
    orgs = read_table(spark, tables_dir, "portal_organizations", "name", "state")
    ds = read_table(spark, tables_dir, "portal_datasets", "name", "owner_org")
    res = read_table(spark, tables_dir, "portal_resources", "resource_id", "dataset")
    org_state = orgs.groupBy(F.col("name").alias("owner_org")).agg(
        F.max(F.col("state") != "deleted").alias("has_live"))
    d = ds.join(org_state, "owner_org", "left").where(F.col("has_live").isNull() | ~F.col("has_live")).select(
        F.lit("dataset").alias("kind"), F.col("name").alias("object_key"), F.col("owner_org").alias("ref"),
        F.when(F.col("has_live").isNull(), F.lit("missing_org")).otherwise(F.lit("deleted_org")).alias("problem"))
    r = res.join(ds.select(F.col("name").alias("dataset")).distinct(), "dataset", "left_anti").select(
        F.lit("resource").alias("kind"), F.col("resource_id").cast("string").alias("object_key"),
        F.col("dataset").alias("ref"), F.lit("missing_dataset").alias("problem"))
    return d.unionByName(r)


def duplicate_portal_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource names stored more than once in one dataset."""
    res = read_table(spark, tables_dir, "portal_resources", "resource_id", "dataset", "name", "content",
                     "last_modified").withColumn("digest", F.sha2("content", 256)).drop("content")
    return res.groupBy("dataset", "name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("resource_id")).alias("resource_ids"),
        F.count_distinct("digest").alias("distinct_contents"),
        F.max("last_modified").alias("latest"),
    ).where(F.col("copies") > 1)


def portal_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets whose recorded resource count differs from the resources stored for them."""
    ds = read_table(spark, tables_dir, "portal_datasets", "name", "extras")
    res = read_table(spark, tables_dir, "portal_resources", "dataset")
    first = F.get(F.filter(F.col("extras"), lambda e: e["key"] == "resource_count"), F.lit(0))["value"]
    recorded = F.when(first.rlike(r"^[+-]?[0-9]+\z"), first.try_cast("long"))
    stored = res.groupBy(F.col("dataset").alias("name")).agg(F.count(F.lit(1)).alias("stored"))
    return ds.select("name", recorded.alias("recorded")).join(stored, "name", "left").select(
        "name", "recorded", F.coalesce("stored", F.lit(0)).cast("long").alias("stored")).where(
        F.col("recorded").isNull() | (F.col("recorded") != F.col("stored")))


def resource_slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys reached by more than one manifest record, with the record that survives."""
    inc = catalog.incoming_resources(_records(spark, tables_dir))
    return inc.groupBy("dataset", "name").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("upload")).alias("uploads"),
        F.max_by("upload", catalog.record_order()).alias("survivor"),
    ).where(F.col("records") > 1)


def dataset_slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugs reached by two or more distinct package ids."""
    pk = _records(spark, tables_dir).select("manifest_id", "package_pos", "package_id").distinct()
    order = F.struct("manifest_id", "package_pos")
    return pk.groupBy(slug(F.col("package_id")).alias("slug")).agg(
        F.array_sort(F.collect_set("package_id")).alias("package_ids"),
        F.min_by("package_id", order).alias("first_title"),
        F.max_by("package_id", order).alias("final_title"),
    ).where(F.size("package_ids") > 1).select("slug", "package_ids", "first_title", "final_title")


def pending_manifest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending ``(dataset, resource_name)``: the last manifest record that targets it."""
    inc = catalog.incoming_resources(_records(spark, tables_dir))
    portal = read_table(spark, tables_dir, "portal_resources", "dataset", "name")
    pending = inc.join(portal.distinct(), ["dataset", "name"], "left_anti")
    return pending.groupBy("dataset", F.col("name").alias("resource_name")).agg(
        F.max_by(F.struct("manifest_id", "record_pos", "upload"), catalog.record_order()).alias("w")).select(
        "dataset", "resource_name", "w.manifest_id", "w.record_pos", "w.upload")


def resume_manifest_publish(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Continue an interrupted upload: publish only the records whose resource is not stored yet.

    Returns the pending records (one per resource key).  Their resources, with fetched
    bytes, are merged into a new snapshot's ``resources`` table; manifests skipped as
    malformed are listed in its ``skipped_manifests`` table.
    """
    out = new_snapshot_dir(spark, snapshot_dir, "resume-publish")
    pending = _write(pending_manifest_records(spark, tables_dir), out, "pending")
    docs = _docs(spark, tables_dir)
    skipped = manifests.parse_bodies(docs).where(F.col("malformed")).select("manifest_id")
    _write(skipped, out, "skipped_manifests")
    recs = _records(spark, tables_dir).join(
        pending.select("manifest_id", "record_pos"), ["manifest_id", "record_pos"], "left_semi")
    winners = _winners(catalog.incoming_resources(recs))
    _write(catalog.merge_resources(read_table(spark, tables_dir, "portal_resources"), _fetched(spark, tables_dir, winners),
                                   stored=True, keys=winners), out, "resources")
    return pending
