"""Rules and limits of the cataloguing jobs.

All values are plain Python data so that they can become plan literals
(``isin``, ``create_map``) on the JVM side and be shipped to the Python
workers that open archives.  Both forms are built from this one object.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Extensions (lower case, with the dot) of files that are never catalogued:
# system, lock and temporary files, geodatabase internals and GIS sidecars.
IGNORED_EXTENSIONS = (
    ".db", ".ds_store", "thumbs.db", ".tmp", ".temp", ".bak", ".lock", ".freelist",
    ".gdb", ".gdbindexes", ".gdbtable", ".gdbtablx", ".atx", ".spx", ".horizon",
    ".cdx", ".fpt", ".ini", ".cfg", ".config", ".log", ".shp", ".shx", ".dbf",
    ".prj", ".sbn", ".sbx", ".cpg", ".qpj", ".gpkg", ".gpkg-journal", ".geojson",
    ".topojson", ".mbtiles",
)

# File-name prefixes of temporary and resource-fork files.
IGNORED_PREFIXES = ("~", "._")

# Whole file names (lower case) that are never catalogued.
IGNORED_NAMES = ("gdb",)

# Title prefixes that office tools put in front of a document title.
TITLE_PREFIXES = (
    "Microsoft Word - ",
    "Microsoft Excel - ",
    "PowerPoint Presentation - ",
    "Adobe Acrobat - ",
)

# Lower-case mimetype to short catalogue format code.
FORMAT_CODES = {
    "application/pdf": "PDF",
    "application/zip": "ZIP",
    "application/msword": "DOC",
    "application/vnd.ms-excel": "XLS",
    "application/vnd.ms-powerpoint": "PPT",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document": "DOCX",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet": "XLSX",
    "application/vnd.openxmlformats-officedocument.presentationml.presentation": "PPTX",
    "text/plain": "TXT",
    "text/csv": "CSV",
    "text/html": "HTML",
    "application/xml": "XML",
    "text/xml": "XML",
    "image/jpeg": "JPEG",
    "image/png": "PNG",
    "image/gif": "GIF",
    "image/tiff": "TIFF",
    "application/geo+json": "GEOJSON",
    "application/vnd.geo+json": "GEOJSON",
    "application/geopackage+sqlite3": "GPKG",
    "application/x-sqlite3": "GPKG",
}

# Two-letter language code to the code of the EU language authority table.
LANGUAGE_AUTHORITY_CODES = {
    "nl": "NLD",
    "en": "ENG",
    "de": "DEU",
    "fr": "FRA",
    "es": "SPA",
    "it": "ITA",
}
LANGUAGE_AUTHORITY_FALLBACK = "UND"
LANGUAGE_URI_PREFIX = "http://publications.europa.eu/resource/authority/language/"

# Sentence used when a file offers neither a description nor body text.
NO_DESCRIPTION_PREFIX = "No description available for: "

# Placeholder descriptions that office templates leave behind.
PLACEHOLDER_DESCRIPTIONS = ("untitled", "no title", "template")
PLACEHOLDER_MARKER = "_x000d_"


@dataclass(frozen=True)
class CatalogRules:
    """Limits and name rules of one cataloguing run (defaults as published)."""

    language_sample_chars: int = 10_000
    max_text_chars: int = 5_242_880
    description_length: int = 250
    description_min: int = 10
    description_max: int = 1_000
    archive_extensions: tuple[str, ...] = (".zip",)
    ignored_extensions: tuple[str, ...] = IGNORED_EXTENSIONS
    ignored_prefixes: tuple[str, ...] = IGNORED_PREFIXES
    ignored_names: tuple[str, ...] = IGNORED_NAMES
    title_prefixes: tuple[str, ...] = TITLE_PREFIXES
    upload_marker: str = "MetaData\\"
    zone: str = "UTC"
    # Inflated bytes one task expands from one container before further inner archives are
    # left to the next level, where other tasks open them.
    level_budget_bytes: int = 256 * 1024 * 1024
    # Most pieces one container's members are split into (each piece carries a copy of the
    # container's bytes to the task that walks it).
    max_container_pieces: int = 16
    format_codes: dict = field(default_factory=lambda: dict(FORMAT_CODES))


DEFAULT_RULES = CatalogRules()
