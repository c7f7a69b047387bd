"""Whole extraction runs: resuming a stopped run and cataloguing scan requests."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.plans import runs


def test_resume_processes_only_unfinished_sources(spark, sf01, tmp_path):
    out = str(tmp_path / "resume")
    listing = runs.resume_extraction_run(spark, sf01, out_dir=out)
    pending = {r["source_path"] for r in listing.collect()}
    assert pending
    events = spark.read.parquet(f"{out}/run_events")
    assert {r["source_path"] for r in events.where(F.col("event") == "started").collect()} == pending
    assert {r["source_path"] for r in events.where(F.col("event") == "finished").collect()} == pending
    summary = spark.read.parquet(f"{out}/summary")
    assert {r["source_path"] for r in summary.collect()} == pending


def test_repeated_log_rows_and_unknown_files_change_no_figure(spark, tmp_path):
    spark.createDataFrame([("/in/a.zip",), ("/in/b.zip",), ("/in/c.zip",)], "source_path string").write.parquet(f"{tmp_path}/source_files.parquet")
    log = [(1, "/in/c.zip", "finished", 9, None), (2, "/in/a.zip", " Started", 1, None), (2, "/in/a.zip", "started", 1, "retry"),
           (2, "/in/a.zip", "FAILED", 1, None), (2, "/in/b.zip", "started", 1, None), (2, "/in/b.zip", "finished", 2, None),
           (2, "/in/gone.zip", "started", 3, None)]
    events = spark.createDataFrame(log + log, "run_id long, source_path string, event string, logged_at long, detail string")
    events.withColumn("logged_at", F.timestamp_seconds("logged_at")).write.parquet(f"{tmp_path}/run_events.parquet")
    listing = runs.unfinished_sources(spark, str(tmp_path))
    assert sorted(map(tuple, listing.collect())) == [("/in/a.zip", "failed", 1), ("/in/c.zip", None, 0)]
    assert listing._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_scan_requests_route_missing_paths_and_folders(spark, sf01, tmp_path):
    out = str(tmp_path / "scan")
    report = runs.catalog_scan_requests(spark, sf01, out_dir=out)
    requests = spark.read.parquet(f"{sf01}/scan_requests.parquet")
    files = {r[0] for r in spark.read.parquet(f"{sf01}/source_files.parquet").select("source_path").collect()}
    missing = {r["path"] for r in requests.collect() if r["path"] not in files and not any(
        f.startswith(r["path"].rstrip("/") + "/") for f in files)}
    errors = spark.read.parquet(f"{out}/errors")
    assert missing <= {r["source"] for r in errors.where(F.col("error") == "not_found").collect()}
    catalogued = {r["source_path"] for r in spark.read.parquet(f"{out}/summary").collect()}
    assert catalogued == {r["path"] for r in requests.collect() if r["path"] in files}
    assert report.where(F.col("code") == "not_found").count() == len(missing)
