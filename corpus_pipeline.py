"""The corpus pipeline: documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all rows that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import jobs
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("exact duplicates", jobs.drop_duplicates),
    ("near duplicates", jobs.drop_near_duplicates),
    ("source mix", jobs.repeat_to_weights),
    ("packing", jobs.pack_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; every stage's result is written before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
