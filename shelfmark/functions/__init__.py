"""Column expressions that hold the cataloguing rules.

Everything here is a built-in Spark expression (no UDF), so it stays in
whole-stage code generation and can be pushed around by the optimizer.
"""

from shelfmark.functions.text import java_trim, is_blank, collapse_ws, strip_edges, blank_to_null
from shelfmark.functions.paths import (
    file_name, package_id, upload_path, is_unsafe_path, relevance_reason, is_archive_name,
)
from shelfmark.functions.formats import bare_mimetype, format_code, is_known_mimetype
from shelfmark.functions.timestamps import parse_iso_instant, iso_instant_string
from shelfmark.functions.slugs import slug
from shelfmark.functions.names import resource_name
from shelfmark.functions.descriptions import description_problem, derive_description
from shelfmark.functions.language import language_uri, language_label

__all__ = [
    "java_trim", "is_blank", "collapse_ws", "strip_edges", "blank_to_null",
    "file_name", "package_id", "upload_path", "is_unsafe_path", "relevance_reason", "is_archive_name",
    "bare_mimetype", "format_code", "is_known_mimetype",
    "parse_iso_instant", "iso_instant_string", "slug", "resource_name",
    "description_problem", "derive_description", "language_uri", "language_label",
]
