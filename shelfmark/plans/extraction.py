"""The extraction job: intake files to entries, outcomes, parsed files and catalogue records.

:class:`Extraction` wires the operators lazily; each property is a DataFrame
plan.  Jobs with several outputs call :meth:`Extraction.materialize` so the
Python stages run once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.config import DEFAULT_RULES, CatalogRules
from shelfmark.operators import archives, documents, language, outcomes, records
from shelfmark.session import materialize, spread
from shelfmark.sources.tables import read_table

ENTRY_KEY = ["source_path", "entry_order"]

# Reference SQL (DuckDB, tables as views): package id of every intake file.
PACKAGE_IDS_SQL = """
SELECT source_path,
       regexp_extract(source_path, '[^/]*$') AS file_name,
       CASE WHEN regexp_matches(regexp_extract(source_path, '[^/]*$'), '^.+[.][^.]*$')
            THEN regexp_extract(regexp_extract(source_path, '[^/]*$'), '^(.+)[.][^.]*$', 1)
            ELSE regexp_extract(source_path, '[^/]*$') END AS package_id
FROM source_files
"""

# Reference SQL: routing of every scan request by exact path comparison.
ROUTED_REQUESTS_SQL = """
WITH files AS (SELECT DISTINCT source_path FROM source_files),
req AS (
  SELECT request_id, path,
         CASE WHEN suffix(path, '/') THEN left(path, length(path) - 1) ELSE path END AS folder
  FROM scan_requests),
kinds AS (
  SELECT request_id, path,
         CASE WHEN EXISTS (SELECT 1 FROM files f WHERE f.source_path = req.path)
                   AND suffix(lower(path), '.zip') THEN 'archive'
              WHEN EXISTS (SELECT 1 FROM files f WHERE f.source_path = req.path) THEN 'file'
              WHEN EXISTS (SELECT 1 FROM files f WHERE starts_with(f.source_path, req.folder || '/')) THEN 'directory'
              ELSE 'missing' END AS kind
  FROM req)
SELECT request_id, path, kind,
       CASE kind WHEN 'missing' THEN 'error' WHEN 'directory' THEN 'ignored' ELSE 'source' END AS status,
       CASE kind WHEN 'missing' THEN 'not_found' WHEN 'directory' THEN 'source_is_directory' END AS reason
FROM kinds
"""

# Reference SQL: files directly in the folder of the first intake path (the default root).
INTAKE_FOLDER_LISTING_SQL = """
WITH root AS (SELECT regexp_replace(min(source_path), '/[^/]*$', '') AS r FROM source_files),
exact AS (SELECT s.* FROM source_files s, root WHERE s.source_path = root.r)
SELECT source_path, length, content FROM exact
UNION ALL
SELECT s.source_path, s.length, s.content FROM source_files s, root
WHERE NOT EXISTS (SELECT 1 FROM exact)
  AND starts_with(s.source_path, root.r || '/')
  AND length(s.source_path) > length(root.r) + 1
  AND NOT contains(substr(s.source_path, length(root.r) + 2), '/')
"""



class Extraction:
    """Lazy plan of one extraction run over ``source_files`` (and ``language_samples``)."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, rules: CatalogRules = DEFAULT_RULES,
                 sources: DataFrame | None = None, samples: DataFrame | None = None,
                 profiles: DataFrame | None = None, extractors: dict | None = None, results: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.rules = rules
        self._sources = sources
        self._samples = samples
        self._profiles = profiles
        self.extractors = extractors
        self.results = results  # parse results by content, see documents.parse_contents

    # -- inputs -------------------------------------------------------------------------
    @cached_property
    def sources(self) -> DataFrame:
        if self._sources is not None:
            return self._sources
        return read_table(self.spark, self.tables_dir, "source_files", "source_path", "length", "content")

    @cached_property
    def samples(self) -> DataFrame:
        if self._samples is not None:
            return self._samples
        return read_table(self.spark, self.tables_dir, "language_samples")

    # -- stages -------------------------------------------------------------------------
    @cached_property
    def entries(self) -> DataFrame:
        """All entries at every depth (archive bytes dropped once expanded)."""
        return archives.expand_entries(self.sources, self.rules, nested=True, keep_archive_bytes=False)

    @cached_property
    def names(self) -> DataFrame:
        """All entries at every depth, for jobs that read no bytes of members."""
        return archives.expand_entries(self.sources, self.rules, nested=True, names_only=True).drop("content", "error_code")

    @cached_property
    def classified(self) -> DataFrame:
        return outcomes.with_outcome(self.entries, self.rules)

    @cached_property
    def parsed(self) -> DataFrame:
        """Resource entries with content type, text status, text and embedded metadata.

        A plan over the staged entries: a job with one output computes only the columns it reads,
        and no text is written to storage on the way.
        """
        res = self.classified.where(F.col("status") == "resource").drop("status", "reason")
        if self.results is not None:
            return documents.with_results(res, self.results)
        # The entries were staged, so their splits spread the work; few splits are dealt out again.
        return documents.parse_documents(spread(res, *ENTRY_KEY), self.rules, self.extractors).drop("content")

    @cached_property
    def outcome_rows(self) -> DataFrame:
        """Report rows over all entries: resource entries carry their text status.

        The parsed rows are the resource entries, so they stand beside the other ones and nothing is joined.
        """
        others = self.classified.where(F.col("status") != "resource").select(*ENTRY_KEY, "locator", "status", "reason")
        resources = self.parsed.select(*ENTRY_KEY, "locator", F.lit("resource").alias("status"), "text_status")
        return outcomes.final_outcomes(others.unionByName(resources, allowMissingColumns=True))

    @cached_property
    def profiles(self) -> DataFrame:
        """Language profiles: as given, else fitted once per application from the samples."""
        if self._profiles is not None:
            return self._profiles
        if self._samples is None and self.tables_dir is not None:
            from shelfmark.plans.language_jobs import fitted_profiles

            return fitted_profiles(self.spark, self.tables_dir)
        return language.fit_language_profiles(self.samples)

    @cached_property
    def detected(self) -> DataFrame:
        """Parsed resource entries with their language.  The text stays behind: records need only its head."""
        return language.detect_languages(self.parsed, ENTRY_KEY, F.col("text"), self.profiles,
                                         self.rules.language_sample_chars).drop("text")

    @cached_property
    def with_language(self) -> DataFrame:
        """The entries whose text could be extracted, with their language."""
        return self.detected.where(F.col("text_status") == "ok")

    @cached_property
    def resources(self) -> DataFrame:
        """Catalogue records of every readable resource entry (all sources)."""
        return records.build_resources(self.with_language, self.rules)

    def materialize(self) -> "Extraction":
        """Parse and detect once for all outputs of a multi-output job.

        What is staged has every column but the text, so it stays small; ``parsed`` then lacks the text too.
        """
        self.parsed = self.detected = materialize(self.detected, "parsed")
        for name in ("outcome_rows", "with_language", "resources"):
            self.__dict__.pop(name, None)
        return self


# -- one function per catalogue query: (spark, tables_dir) -> DataFrame ----------------------

def scan_sources(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Files of one intake folder (not recursive), or the single file named by ``root``.

    ``root`` defaults to the folder holding the first intake file in path order.
    """
    from shelfmark.sources import intake

    files = read_table(spark, tables_dir, "source_files", "source_path", "length", "content")
    if root is None:
        first = files.select(F.min("source_path").alias("p")).first()["p"]
        root = first.rsplit("/", 1)[0]
    return intake.scan_sources(files, root)


def route_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scan request: missing path, folder, archive or loose file."""
    from shelfmark.sources import intake

    return intake.route_sources(read_table(spark, tables_dir, "scan_requests"),
                                read_table(spark, tables_dir, "source_files", "source_path"))


def assign_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package id of every intake file: its file name up to the last dot."""
    from shelfmark.functions.paths import package_id

    files = read_table(spark, tables_dir, "source_files", "source_path")
    return files.select(
        "source_path",
        F.substring_index("source_path", "/", -1).alias("file_name"),
        package_id(F.col("source_path")).alias("package_id"),
    )


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every top-level archive, one level deep."""
    return archives.expand_archives(
        read_table(spark, tables_dir, "source_files", "source_path", "content"))


def expand_nested_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All entries at every depth, with their bytes."""
    ex = Extraction(spark, tables_dir)
    return archives.expand_entries(ex.sources, ex.rules, nested=True, keep_archive_bytes=True).select(
        "source_path", "entry_order", "depth", "entry_name", "locator", "is_directory", "content", "error_code")


def flag_unsafe_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip-slip audit of every archive member name."""
    return outcomes.flag_unsafe_paths(Extraction(spark, tables_dir).names)


def filter_relevant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevance verdict of every entry except top-level archives."""
    ex = Extraction(spark, tables_dir)
    return outcomes.filter_relevant(ex.names, ex.rules)


def classify_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome status and reason per entry."""
    ex = Extraction(spark, tables_dir)
    return ex.classified.select(*ENTRY_KEY, "locator", "status", "reason")


def split_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run report rows (result, error, ignored), also written as three tables.

    The rows are computed once for all three outputs.  ``out_dir`` defaults to a new folder
    under the session's checkpoint folder.
    """
    from shelfmark.session import work_dir

    rows = materialize(Extraction(spark, tables_dir).outcome_rows)
    write_outcome_tables(rows, out_dir or work_dir(spark, "outcomes"))
    return rows


def write_outcome_tables(rows: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write results, errors and ignored entries as three Parquet tables under ``out_dir``."""
    rows.where(F.col("outcome") == "result").select(*ENTRY_KEY, "source").write.mode(mode).parquet(
        f"{out_dir}/results")
    rows.where(F.col("outcome") == "error").select(*ENTRY_KEY, "source", F.col("code").alias("error")).write.mode(
        mode).parquet(f"{out_dir}/errors")
    rows.where(F.col("outcome") == "ignored").select(*ENTRY_KEY, "source", F.col("code").alias("reason")).write.mode(
        mode).parquet(f"{out_dir}/ignored")


def detect_content_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content type of every resource entry, from its bytes alone."""
    return Extraction(spark, tables_dir).parsed.select(*ENTRY_KEY, "content_type")


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body text of every resource entry, or ``parse_failed``."""
    return Extraction(spark, tables_dir).parsed.select(*ENTRY_KEY, F.col("text_status").alias("status"), "text")


def extract_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedded title, description, creator and dates of every resource entry.

    Values are trimmed and blanks become null, except the dates, which stay as found;
    ``status`` is ``parse_failed`` when the file could not be parsed.
    """
    return Extraction(spark, tables_dir).parsed.select(
        *ENTRY_KEY, "content_type", F.col("text_status").alias("status"), "title",
        F.col("description_raw").alias("description"), F.col("creator_raw").alias("creator"),
        F.col("created_raw").alias("created"), F.col("modified_raw").alias("modified"))


def derive_paths(spark: SparkSession, tables_dir: str, marker: str | None = None) -> DataFrame:
    """File name and upload path of every entry."""
    from shelfmark.functions.paths import file_name, upload_path

    ex = Extraction(spark, tables_dir)
    return ex.names.select(
        *ENTRY_KEY, file_name(F.col("entry_name")).alias("file_name"),
        upload_path(F.col("locator"), marker if marker is not None else ex.rules.upload_marker).alias("upload"))


def derive_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource name of every resource entry."""
    from shelfmark.functions.names import resource_name
    from shelfmark.functions.paths import file_name

    ex = Extraction(spark, tables_dir)
    return ex.parsed.select(*ENTRY_KEY, resource_name(F.col("title"), file_name(F.col("entry_name")),
                                                      ex.rules.title_prefixes).alias("name"))


def validate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every embedded description."""
    from shelfmark.functions.descriptions import description_problem

    ex = Extraction(spark, tables_dir)
    problem = description_problem(F.col("description_raw"), ex.rules)
    return ex.parsed.where(F.col("description_raw").isNotNull()).select(
        *ENTRY_KEY, problem.isNull().alias("valid"), problem.alias("reason"))


def derive_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description and tier of every resource entry."""
    from shelfmark.functions.descriptions import derive_description_from_head
    from shelfmark.functions.paths import file_name

    ex = Extraction(spark, tables_dir)
    d = derive_description_from_head(F.col("description_raw"), F.col("text_head"), F.col("text_chars"),
                                     file_name(F.col("entry_name")), ex.rules)
    return ex.parsed.select(*ENTRY_KEY, d["description"].alias("description"), d["tier"].alias("tier"))


def normalize_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bare mimetype and format code of every resource entry."""
    from shelfmark.functions.formats import bare_mimetype, format_code

    mt = bare_mimetype(F.col("content_type"))
    return Extraction(spark, tables_dir).parsed.select(*ENTRY_KEY, mt.alias("mimetype"), format_code(mt).alias("format"))


def normalize_timestamps(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Embedded creation and modification dates as UTC instants."""
    from shelfmark.functions.timestamps import parse_iso_instant

    return Extraction(spark, tables_dir).parsed.select(
        *ENTRY_KEY, parse_iso_instant(F.col("created_raw"), zone).alias("created"),
        parse_iso_instant(F.col("modified_raw"), zone).alias("last_modified"))


def detect_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every readable resource entry, null when uncertain."""
    return Extraction(spark, tables_dir).with_language.select(*ENTRY_KEY, "language", "is_certain")


def map_language_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EU authority URI of every detected language."""
    return Extraction(spark, tables_dir).resources.select(*ENTRY_KEY, "language_uri")


def build_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provenance map of every resource entry, also of those that could not be parsed."""
    ex = Extraction(spark, tables_dir)
    return records.build_resources(ex.detected, ex.rules).select(*ENTRY_KEY, "extras")


def build_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue record of every readable resource entry."""
    return Extraction(spark, tables_dir).resources.drop("language")


def assign_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slug of every distinct package id and entry file name."""
    from shelfmark.functions.paths import file_name, package_id
    from shelfmark.functions.slugs import slug

    ex = Extraction(spark, tables_dir)
    pkgs = ex.sources.select(package_id(F.col("source_path")).alias("value"))
    names = ex.names.select(file_name(F.col("entry_name")).alias("value"))
    return pkgs.unionByName(names).distinct().select("value", slug(F.col("value")).alias("slug"))


def summarize_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per intake file: resources, errors and ignored entries."""
    ex = Extraction(spark, tables_dir)
    return records.summarize_sources(ex.sources, ex.outcome_rows)


def group_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package: winning source, record count, locators and formats."""
    ex = Extraction(spark, tables_dir)
    return records.group_packages(ex.sources, ex.resources)


def write_manifest(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all packages and their records as one manifest document, overwriting ``path``.

    ``path`` defaults to a new folder under the session's checkpoint folder.  Errors and
    ignored entries are not written.  Returns the document's lines as written.
    """
    from shelfmark.session import work_dir
    from shelfmark.sources import manifests

    ex = Extraction(spark, tables_dir)
    path = path or work_dir(spark, "manifest")
    found = materialize(ex.resources, "resources")  # the document's rows and its empty packages both read them
    manifests.write_manifest_document(records.manifest_records(ex.sources, found), path)
    return spark.read.text(path)


def load_tabular_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of every CSV resource, each with its file's header."""
    from shelfmark.functions.paths import file_name
    from shelfmark.operators import tabular

    named = Extraction(spark, tables_dir).classified.where((F.col("status") == "resource") & F.lower(file_name(F.col("entry_name"))).endswith(".csv"))
    return tabular.load_rows(named.where(documents.sniff_content_type(F.col("content")) == "text/plain"), ENTRY_KEY)
