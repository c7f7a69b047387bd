"""The corpus jobs as functions of (spark, tables_dir), each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import centroids, exact_duplicates, mixing, near_duplicates, neighbours, packing, page_text, sharding, toxicity, url_filter
from shelfmark.session import work_dir
from shelfmark.sources.tables import read_table

SHARDS = 24
#: Site rules of the URL filter.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-identical documents that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "class_size")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts and which of them stays."""
    return exact_duplicates.duplicate_groups(read_table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt into 24 shards of near equal bytes."""
    placed = sharding.shard_records(read_table(spark, tables_dir, "documents"), SHARDS, work_dir(spark, "shard-maps"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def _toxicity_network(spark: SparkSession, tables_dir: str) -> toxicity.Network:
    """Learn from the labelled documents outside the held-out fifth."""
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").where(learned & F.col("toxic").isNotNull())
    return toxicity.fit_labelled(read_table(spark, tables_dir, "documents", "doc_id", "text"), labels.withColumnRenamed("toxic", "label"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, _toxicity_network(spark, tables_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens; the vocabulary lies in ``$TOKENIZER_DIR``."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL, by the site rules or else by the trees."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.label_by_words(pages))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_main_text(read_table(spark, tables_dir, "pages", "page_id", "url", "html"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents", "doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of 64 components in 40 clusters, after five rounds."""
    seed = lambda vec_id: F.sha2(F.concat(F.lit("2:"), vec_id.cast("string")), 256)
    return centroids.cluster(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"), 64, 40, 5, seed)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network doesn't reject; it learns from the labelled ones in ``tables_dir``."""
    return docs.where(toxicity.toxicity(docs, _toxicity_network(spark, tables_dir)) < 0.5)


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text are in ``kept`` (doc_id, digest), one row for each."""
    row = ["id_hash", "digest"]
    kept = kept.select(F.xxhash64("doc_id", "digest").alias("id_hash"), "digest")
    digest = exact_duplicates.sha256(F.coalesce("text", F.lit("")))
    # The document travels as one column, so its own columns can have any names.
    found = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64("doc_id", digest).alias("id_hash"), digest.alias("digest"))
    return found.join(kept, row, "left_semi").dropDuplicates(row).select("document.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group with equal texts."""
    return _only(docs, exact_duplicates.duplicate_groups(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return _only(docs, near_duplicates.near_duplicate_classes(docs).where("kept"))


def repeat_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs, whole=True).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def pack_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus as packed sequences: every piece with its token ids and its place."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)
