"""shelfmark: a Spark-native file cataloguing engine.

Turns an intake of files and nested ZIP archives into catalogue records
(organizations, datasets, resources), with errors, ignored entries and
per-source summaries reported as tables of their own.  Every job is a
DataFrame plan; Python runs on executors only where bytes must be opened
(ZIP members, HTML and Office parts).
"""

from shelfmark.config import CatalogRules, DEFAULT_RULES

__all__ = ["CatalogRules", "DEFAULT_RULES"]
