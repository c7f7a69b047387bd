"""Reading the Parquet tables of an intake and catalogue snapshot folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "source_files", "scan_requests", "manifest_docs", "portal_organizations",
    "portal_datasets", "portal_resources", "language_samples", "run_events",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Is ``path`` a folder in the file system it names?  False where nothing is there."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """One table of ``tables_dir``; listing ``columns`` keeps the scan to those columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
