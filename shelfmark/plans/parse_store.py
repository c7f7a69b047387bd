"""Parse results kept from run to run, one for each distinct content ever delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import documents
from shelfmark.plans.extraction import Extraction
from shelfmark.session import work_dir


def store_parse_results(spark: SparkSession, tables_dir: str, stored: DataFrame | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Parse what isn't in ``stored`` and write all results to ``out_dir`` for the next run.

    ``entries`` counts the present entries with the content; results of content that is no longer
    delivered stay, with 0.  ``Extraction(..., results=...)`` reads the written table instead of parsing.
    """
    ex = Extraction(spark, tables_dir)
    held = ex.classified.where("status = 'resource'")
    path = out_dir or work_dir(spark, "parse-results")
    documents.parse_contents(held, ex.rules, stored=stored).write.parquet(path)
    return spark.read.parquet(path).select(
        "content_sha256", F.col("size").alias("bytes"), "content_type", F.col("text_status").alias("status"), "text", "entries")
