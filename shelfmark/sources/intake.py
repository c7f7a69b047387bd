"""Intake tables: listing one folder and routing requested paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.config import DEFAULT_RULES, CatalogRules
from shelfmark.functions.paths import is_archive_name


def scan_sources(source_files: DataFrame, root: str) -> DataFrame:
    """Files directly in folder ``root`` (not recursive), or the single file named by ``root``.

    Comparison is exact; glob characters in ``root`` are literal.  Fails when ``root``
    names neither a file nor a folder holding files.
    """
    root = root.removesuffix("/")
    prefix = root + "/"
    files = source_files.select("source_path", "length", "content")
    exact = files.where(F.col("source_path") == root)
    direct = files.where(
        F.col("source_path").startswith(prefix) & ~F.substr("source_path", F.lit(len(prefix) + 1)).contains("/")
        & (F.char_length("source_path") > len(prefix))
    )
    probe = source_files.where((F.col("source_path") == root) | F.col("source_path").startswith(prefix)).select(
        F.max(F.col("source_path") == root).alias("is_file"), F.count(F.lit(1)).alias("n")
    ).first()
    if probe is None or probe["n"] == 0:
        raise FileNotFoundError(f"intake root does not exist: {root}")
    return exact if probe["is_file"] else direct


def route_sources(requests: DataFrame, source_files: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Per request: ``kind`` archive, file, directory or missing, with status and reason.

    Paths are used exactly as given.  Exact matches are an equi-join; folder matches join
    the request with every parent folder of every source (one row per folder, deduplicated),
    so no request is compared with all sources.
    """
    paths = source_files.select("source_path")
    files = paths.select(F.col("source_path").alias("path"), F.lit(True).alias("is_source"))
    # Every proper parent folder of every source, once.
    parts = F.split(F.col("source_path"), "/")
    folders = paths.select(
        F.explode(F.slice(F.sequence(F.lit(0), F.size(parts) - 1), 2, F.size(parts))).alias("_n"), parts.alias("_p")
    ).select(F.array_join(F.slice("_p", F.lit(1), F.col("_n")), "/").alias("folder")).distinct()
    folders = folders.select(F.col("folder"), F.lit(True).alias("is_folder"))
    req = requests.select("request_id", "path")
    as_folder = F.when(F.col("path").endswith("/"), F.expr("substring(path, 1, char_length(path) - 1)")).otherwise(
        F.col("path"))
    joined = (
        req.join(files.dropDuplicates(["path"]), "path", "left")
        .withColumn("_folder", as_folder)
        .join(folders, F.col("_folder") == F.col("folder"), "left")
    )
    kind = (
        F.when(F.col("is_source") & is_archive_name(F.col("path"), rules), F.lit("archive"))
        .when(F.col("is_source"), F.lit("file"))
        .when(F.col("is_folder"), F.lit("directory"))
        .otherwise(F.lit("missing"))
    )
    return joined.select("request_id", "path", kind.alias("kind")).select(
        "request_id", "path", "kind",
        F.when(F.col("kind") == "missing", F.lit("error")).when(F.col("kind") == "directory", F.lit("ignored"))
        .otherwise(F.lit("source")).alias("status"),
        F.when(F.col("kind") == "missing", F.lit("not_found"))
        .when(F.col("kind") == "directory", F.lit("source_is_directory")).alias("reason"),
    )
