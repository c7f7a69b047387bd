"""Fitting and evaluating the language profiles from labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import language
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table, table_path

_FITTED: dict[tuple, DataFrame] = {}


def _table_version(spark: SparkSession, path: str) -> str:
    """Modification time of a table path, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.getFileStatus(hpath).getModificationTime())


def fitted_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of ``language_samples`` in ``tables_dir``, fitted once per application.

    Like a detector model, the profile is fitted once and reused by every job of the
    application; a changed samples table (new modification time) is fitted again.
    """
    path = table_path(tables_dir, "language_samples")
    key = (spark.sparkContext.applicationId, path, _table_version(spark, path))
    if key not in _FITTED:
        samples = read_table(spark, tables_dir, "language_samples", "lang", "text")
        _FITTED[key] = materialize(language.fit_language_profiles(samples), "profiles")
    return _FITTED[key]


def fit_language_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character n-gram profiles learnt from all labelled samples."""
    return language.fit_language_profiles(read_table(spark, tables_dir, "language_samples", "lang", "text"))


def evaluate_language_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language precision and coverage on held-out reviewed samples."""
    return language.evaluate_language_detection(read_table(spark, tables_dir, "language_samples"))


def language_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which languages the profiles confuse: held-out sample counts per label and detected language."""
    return language.language_confusion(read_table(spark, tables_dir, "language_samples"))
