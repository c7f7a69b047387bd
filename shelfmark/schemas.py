"""Explicit schemas of the tables that flow between operators."""

from pyspark.sql import types as T

ENTRY_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("entry_order", T.ArrayType(T.IntegerType())),
    T.StructField("depth", T.IntegerType()),
    T.StructField("entry_name", T.StringType()),
    T.StructField("locator", T.StringType()),
    T.StructField("is_directory", T.BooleanType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("stored_bytes", T.LongType()),
    T.StructField("inflated_bytes", T.LongType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("content_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("failed", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("creator", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("modified", T.StringType()),
])

MANIFEST_RECORD_FIELDS = ("upload", "name", "description", "format", "mimetype", "created", "last_modified")

DATASET_EXTRAS = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))
