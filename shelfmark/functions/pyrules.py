"""Python mirror of the name rules, for code that runs inside executor tasks.

The archive walker must decide whether to open an inner archive before Spark
sees its members, so it needs the safety and relevance rules in Python.  They
are built from the same :class:`CatalogRules` as the Column expressions, and
the tests check that both forms agree.
"""

from __future__ import annotations

import re

from shelfmark.config import DEFAULT_RULES, CatalogRules

_TRIM = "".join(chr(c) for c in range(0x21))
_DRIVE = re.compile(r"^[A-Za-z]:/")


def java_trim(s: str) -> str:
    return s.strip(_TRIM)


def is_blank(s: str | None) -> bool:
    """Null, empty or Java white space only (no-break spaces and NEL are not white space)."""
    return s is None or all(c.isspace() and c not in "\u00a0\u2007\u202f\u0085" for c in s)


def file_name(name: str | None) -> str:
    if name is None:
        return ""
    return java_trim(name).replace("\\", "/").rsplit("/", 1)[-1]


def is_unsafe_path(name: str | None) -> bool:
    if is_blank(name):
        return False
    norm = java_trim(name).replace("\\", "/")
    return norm.startswith("/") or bool(_DRIVE.match(norm)) or ".." in norm.split("/")


def is_archive_name(name: str | None, rules: CatalogRules = DEFAULT_RULES) -> bool:
    low = (name or "").lower()
    return any(low.endswith(ext) for ext in rules.archive_extensions)


def relevance_reason(name: str | None, rules: CatalogRules = DEFAULT_RULES) -> str | None:
    fname = file_name(name).lower()
    if not name or not fname:
        return "blank_name"
    raw = name.lower()
    if ".gdb/" in raw or raw.endswith(".gdb"):
        return "geodatabase"
    if any(fname.startswith(p) for p in rules.ignored_prefixes):
        return "prefix"
    if fname in rules.ignored_names:
        return "filename"
    dot = fname.rfind(".")
    if 0 < dot < len(fname) - 1 and fname[dot:] in rules.ignored_extensions:
        return "extension"
    return None
