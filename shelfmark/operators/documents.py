"""Content typing, text and embedded metadata of catalogue entries.

Typing by magic bytes and the decoding of plain text are built-in Spark
expressions.  Only HTML, Office packages and PDF headers go through a small
Arrow-batched Python helper, and only those rows carry their bytes into it.
"""

from __future__ import annotations

import io
import re
import zipfile
from html.parser import HTMLParser
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.config import DEFAULT_RULES, CatalogRules
from shelfmark.functions.descriptions import text_chars, text_head
from shelfmark.functions.text import blank_to_null
from shelfmark.schemas import DOCUMENT_SCHEMA
from shelfmark.session import materialize, ship_package

WORD_TYPE = "application/vnd.openxmlformats-officedocument.wordprocessingml.document"
SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
SLIDES_TYPE = "application/vnd.openxmlformats-officedocument.presentationml.presentation"

# Leading bytes of binary formats and their content types.
MAGIC_TYPES = (
    (b"%PDF-", "application/pdf"),
    (b"\x89PNG\r\n\x1a\n", "image/png"),
    (b"\xff\xd8\xff", "image/jpeg"),
    (b"GIF87a", "image/gif"),
    (b"GIF89a", "image/gif"),
    (b"II*\x00", "image/tiff"),
    (b"MM\x00*", "image/tiff"),
    (b"PK\x03\x04", "application/zip"),
    (b"PK\x05\x06", "application/zip"),
    (b"PK\x07\x08", "application/zip"),
    (b"SQLite format 3\x00", "application/x-sqlite3"),
)

# Types whose bytes the Python helper opens.
RICH_TYPES = ("application/zip", "text/html", "application/pdf")
PLAIN_TYPES = ("text/plain", "application/xml")

_LEAD = r"^(?:\x{EF}\x{BB}\x{BF})?[\t\n\x{0B}\f\r ]*"
#: Bytes in which markup is looked for, unless white space fills them; the longest pattern fits behind them.
_LEAD_BYTES = 256
_MARKUP_BYTES = len("<!doctype html")


def _starts(content: Column, magic: bytes) -> Column:
    return F.substring(content, 1, len(magic)) == F.lit(bytearray(magic))


def sniff_content_type(content: Column) -> Column:
    """Content type from the bytes alone; ZIP packages are refined by :func:`inspect_documents`."""
    # Leading white space of any length may precede markup, so where it fills the beginning
    # the anchored patterns see the whole content.
    beginning = F.decode(F.substring(content, 1, _LEAD_BYTES), "ISO-8859-1")
    head = F.decode(F.when(beginning.rlike(_LEAD + r"\z"), content).otherwise(
        F.substring(content, 1, _LEAD_BYTES + _MARKUP_BYTES)), "ISO-8859-1")
    expr = F.when(content.isNull() | (F.length(content) == 0), F.lit(None).cast("string"))
    for magic, ctype in MAGIC_TYPES:
        expr = expr.when(_starts(content, magic), F.lit(ctype))
    return (
        expr.when(head.rlike("(?i)" + _LEAD + r"(?:<!doctype html|<html)"), F.lit("text/html"))
        .when(head.rlike(_LEAD + r"<\?xml"), F.lit("application/xml"))
        .when(~F.contains(content, F.lit(bytearray(b"\x00"))), F.lit("text/plain"))
        .otherwise(F.lit("application/octet-stream"))
    )


def decode_text(content: Column) -> Column:
    """UTF-8 without a leading BOM, or Latin-1 when the bytes are not valid UTF-8."""
    utf8 = content.cast("string")
    return F.when(~F.is_valid_utf8(utf8), F.decode(content, "ISO-8859-1")).when(
        utf8.startswith("\ufeff"), F.substring(utf8, 2, 2**31 - 1)).otherwise(utf8)


# --- Python helpers for rich formats (run inside executor tasks) -------------------------

#: Elements that can stand in the head of a page; any other one ends it, closed or not.
HEAD_ELEMENTS = frozenset("head title base link meta style script noscript template".split())


class _HtmlText(HTMLParser):
    """Body text without scripts and styles, plus title and named meta tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.skip = 0
        self.in_head = False
        self.in_title = False
        self.title_parts: list[str] = []
        self.seen_title = False
        self.parts: list[str] = []
        self.meta: dict[str, str] = {}

    def handle_starttag(self, tag, attrs):
        self.in_head = self.in_head and tag in HEAD_ELEMENTS
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "head":
            self.in_head = True
        elif tag == "title" and not self.seen_title:
            self.in_title = True
        elif tag == "meta":
            d = {k.lower(): (v or "") for k, v in attrs}
            key = (d.get("name") or d.get("property") or "").lower()
            if key and "content" in d:
                self.meta.setdefault(key, d["content"])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style"):
            self.skip -= 1

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        elif tag == "head":
            self.in_head = False
        elif tag == "title" and self.in_title:
            self.in_title = False
            self.seen_title = True

    def handle_data(self, data):
        if self.skip:
            return
        if self.in_title:
            self.title_parts.append(data)
        elif not self.in_head:
            self.parts.append(data)


def _xml_root(data: bytes):
    if b"<!DOCTYPE" in data or b"<!ENTITY" in data:
        raise ValueError("entity declarations are refused")
    return ElementTree.fromstring(data)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _office(data: bytes, ctype: str) -> dict:
    zf = zipfile.ZipFile(io.BytesIO(data))
    names = set(zf.namelist())
    out: dict = {"content_type": ctype}
    if "docProps/core.xml" in names:
        for el in _xml_root(zf.read("docProps/core.xml")):
            key = _local(el.tag)
            if key in ("title", "description", "creator", "created", "modified") and key not in out:
                out[key] = el.text
    texts: list[str] = []
    if ctype == WORD_TYPE:
        root = _xml_root(zf.read("word/document.xml"))
        word = root.tag.rsplit("}", 1)[0] + "}"
        for el in root.iter():  # in document order, so a text box's runs come once
            if el.tag == f"{word}p":
                texts.append("")
            elif el.tag == f"{word}t" and texts:
                texts[-1] += el.text or ""
    elif ctype == SHEET_TYPE:
        if "xl/sharedStrings.xml" in names:
            root = _xml_root(zf.read("xl/sharedStrings.xml"))
            for si in root:
                texts.append("".join(t.text or "" for t in si.iter() if _local(t.tag) == "t"))
    out["text"] = "\n".join(texts)
    return out


def office_type(data: bytes) -> str:
    """Refine a ZIP container by the parts its ``[Content_Types].xml`` overrides."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        if "[Content_Types].xml" not in zf.namelist():
            return "application/zip"
        root = _xml_root(zf.read("[Content_Types].xml"))
    except Exception:
        return "application/zip"
    parts = [el.get("PartName", "") for el in root if _local(el.tag) == "Override"]
    for prefix, ctype in (("/word/", WORD_TYPE), ("/xl/", SHEET_TYPE), ("/ppt/", SLIDES_TYPE)):
        if any(p.startswith(prefix) for p in parts):
            return ctype
    return "application/zip"


_PDF_KEY = re.compile(rb"/(Title|Author|Subject|CreationDate|ModDate)\s*(?=[(<])")
_PDF_BRACKET = re.compile(rb"\\.|[()]", re.S)
_PDF_INFO = re.compile(rb"/Info\s+(\d+)\s+(\d+)\s+R")
_PDF_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
_PDF_CONTROLS = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}
_PDF_DATE = re.compile(r"^D:(\d{4})(\d{2})?(\d{2})?(\d{2})?(\d{2})?(\d{2})?(Z|[+-]\d{2}'?\d{2}'?)?")


def _pdf_date(raw: str) -> str:
    """PDF date ``D:YYYYMMDDHHmmSS+hh'mm'`` to ISO-8601, as document parsers report it."""
    m = _PDF_DATE.match(raw)
    if not m:
        return raw
    y, mo, d, h, mi, s, off = m.groups()
    iso = f"{y}-{mo or '01'}-{d or '01'}T{h or '00'}:{mi or '00'}:{s or '00'}"
    if off == "Z":
        iso += "Z"
    elif off:
        digits = off.replace("'", "")
        iso += f"{digits[:3]}:{digits[3:5]}"
    return iso


def _pdf_string(data: bytes, start: int) -> tuple[str, int]:
    """The string that starts at ``start``, in brackets or as hexadecimal digits, and where it ends."""
    if data[start : start + 1] == b"<":
        end = data.find(b">", start) % (len(data) + 1)
        digits = b"".join(data[start + 1 : end].split())
        value = bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode())
    else:
        depth, end = 0, len(data)
        for bracket in _PDF_BRACKET.finditer(data, start):  # balanced brackets need no backslash
            depth += {b"(": 1, b")": -1}.get(bracket[0], 0)
            if not depth:
                end = bracket.start()
                break
        value = _PDF_ESCAPE.sub(lambda m: bytes([int(m[1], 8) & 255]) if m[1][:1] in b"01234567" else _PDF_CONTROLS.get(m[1], m[1]), data[start + 1 : end])
    if value[:2] in (b"\xfe\xff", b"\xff\xfe"):
        return value.decode("utf-16", "replace"), end
    if value[:3] == b"\xef\xbb\xbf":
        return value[3:].decode("utf-8", "replace"), end
    return value.decode("latin-1"), end


def _pdf(data: bytes) -> dict:
    """Strings of a PDF's information dictionary, the one that the last trailer refers to."""
    out: dict = {"content_type": "application/pdf", "text": ""}
    keys = {"Title": "title", "Author": "creator", "Subject": "description",
            "CreationDate": "created", "ModDate": "modified"}
    info = _PDF_INFO.findall(data)
    found = re.findall(rb"(?<!\d)%s\s+%s\s+obj(.*?)endobj" % info[-1], data, re.S) if info else []
    entry = _PDF_KEY.search(found[-1]) if found else None
    while entry:
        name = keys[entry[1].decode()]
        value, end = _pdf_string(found[-1], entry.end())
        out[name] = _pdf_date(value) if name in ("created", "modified") else value
        entry = _PDF_KEY.search(found[-1], end)
    return out


Extractors = dict  # content type from the bytes -> callable(bytes) -> dict of document fields


def inspect_document(sniffed: str | None, data: bytes | None, max_chars: int,
                     extractors: Extractors | None = None) -> dict:
    """Type, text and metadata of one HTML, Office/ZIP or PDF file; failures set ``failed``.

    ``extractors`` maps a content type found from the bytes to a callable that returns a
    dict with any of ``content_type``, ``text``, ``title``, ``description``, ``creator``,
    ``created`` and ``modified``; it replaces the built-in handling of that type.
    """
    if data is None or sniffed is None:
        return {}
    try:
        if extractors and sniffed in extractors:
            out = {"content_type": sniffed, "text": "", **extractors[sniffed](data)}
        elif sniffed == "application/zip":
            ctype = office_type(data)
            out = _office(data, ctype) if ctype != "application/zip" else {"content_type": ctype, "text": ""}
        elif sniffed == "text/html":
            try:
                html = data.decode("utf-8")
            except UnicodeDecodeError:
                html = data.decode("latin-1")
            p = _HtmlText()
            p.feed(html.lstrip("﻿"))
            p.close()
            out = {
                "content_type": "text/html", "text": "".join(p.parts),
                "title": "".join(p.title_parts) if p.seen_title or p.title_parts else None,
                "description": p.meta.get("description"),
                "creator": p.meta.get("author") or p.meta.get("dc.creator"),
                "created": p.meta.get("dcterms.created"),
                "modified": p.meta.get("dcterms.modified"),
            }
        elif sniffed == "application/pdf":
            out = _pdf(data)
        else:
            return {}
    except Exception:
        ctype = office_type(data) if sniffed == "application/zip" else sniffed
        return {"content_type": ctype, "failed": True}
    if out.get("text") is not None and len(out["text"]) > max_chars:
        out["failed"] = True
        out["text"] = None
    out.setdefault("failed", False)
    return out


def _inspect_series(sniffed: pd.Series, content: pd.Series, max_chars: int,
                    extractors: Extractors | None = None) -> pd.DataFrame:
    rows = [inspect_document(s, c, max_chars, extractors) for s, c in zip(sniffed, content)]
    return pd.DataFrame({f.name: [r.get(f.name) for r in rows] for f in DOCUMENT_SCHEMA.fields})


def inspect_documents_udf(max_chars: int, extractors: Extractors | None = None):
    @F.pandas_udf(DOCUMENT_SCHEMA)
    def inspect(sniffed: pd.Series, content: pd.Series) -> pd.DataFrame:
        return _inspect_series(sniffed, content, max_chars, extractors)
    # Spark may copy a deterministic function into the filters below it, and would then parse each file twice.
    return inspect.asNondeterministic()


def parse_documents(entries: DataFrame, rules: CatalogRules = DEFAULT_RULES,
                    extractors: Extractors | None = None) -> DataFrame:
    """Add ``content_type``, ``text_status``, ``text`` and the embedded metadata columns.

    ``text_status`` is ``parse_failed`` for empty content, unreadable Office packages
    and text over the limit; ``text`` is then null.  Only rows of the types the Python
    helper handles (HTML, ZIP/Office, PDF and those of ``extractors``) carry bytes into it.
    """
    ship_package(entries.sparkSession)
    sniffed = sniff_content_type(F.col("content"))
    rich = inspect_documents_udf(rules.max_text_chars, extractors)
    rich_types = tuple(dict.fromkeys(RICH_TYPES + tuple(extractors or ())))
    df = entries.withColumn("_sniffed", sniffed)
    # Spark evaluates a Python UDF for every row, whatever condition surrounds it, so the
    # bytes of other rows are nulled before they would cross into Python.
    is_rich = F.col("_sniffed").isin(*rich_types)
    df = df.withColumn("_doc", rich(F.when(is_rich, F.col("_sniffed")), F.when(is_rich, F.col("content"))))
    plain = decode_text(F.col("content"))
    is_plain = F.col("_sniffed").isin(*PLAIN_TYPES) & ~F.col("_sniffed").isin(*rich_types)
    text = (
        F.when(is_plain, plain)
        .when(F.col("_sniffed").isin(*rich_types), F.col("_doc.text"))
        .when(F.col("_sniffed").isNotNull(), F.lit(""))
    )
    failed = (
        F.col("content").isNull() | (F.length("content") == 0)
        | F.coalesce(F.col("_doc.failed"), F.lit(False))
        # A text has no more characters than bytes, so only long ones are counted.
        | (is_plain & (F.length("content") > rules.max_text_chars) & (F.char_length(plain) > rules.max_text_chars))
    )
    return (
        df.withColumn("content_type", F.coalesce(F.col("_doc.content_type"), F.col("_sniffed")))
        .withColumn("size", F.coalesce(F.length("content"), F.lit(0)).cast("long"))
        .withColumn("text_status", F.when(failed, F.lit("parse_failed")).otherwise(F.lit("ok")))
        .withColumn("text", F.when(~failed, text))
        .withColumn("text_head", text_head(F.col("text"), rules))
        .withColumn("text_chars", text_chars(F.col("text")))
        .withColumn("title", blank_to_null(F.col("_doc.title")))
        .withColumn("description_raw", blank_to_null(F.col("_doc.description")))
        .withColumn("creator_raw", blank_to_null(F.col("_doc.creator")))
        .withColumn("created_raw", F.col("_doc.created"))
        .withColumn("modified_raw", F.col("_doc.modified"))
        .drop("_doc", "_sniffed")
    )


def parse_contents(entries: DataFrame, rules: CatalogRules = DEFAULT_RULES, extractors: Extractors | None = None,
                   stored: DataFrame | None = None) -> DataFrame:
    """Parse results of every distinct content in ``entries``, and those in ``stored``, by ``content_sha256``.

    Content whose result is stored isn't parsed again.  A parse reads nothing but the bytes, so one
    entry stands for all that hold the same; it is chosen by key.  The column ``entries`` tells how many
    hold the content now, 0 if it is only stored.
    """
    key = ["source_path", "entry_order"]
    found = entries.select(*key, F.sha2("content", 256).alias("content_sha256")).where("content_sha256 IS NOT NULL")
    chosen = found.groupBy("content_sha256").agg(F.min(F.struct(*key)).alias("e"), F.count("*").alias("entries")).select(
        "content_sha256", "e.*", "entries")
    if stored is not None:
        counted = materialize(chosen, "contents")  # new contents and the counts of the stored ones both come from it
        chosen = counted.join(stored.select("content_sha256"), "content_sha256", "left_anti")
    parsed = parse_documents(entries.select(*key, "content").join(chosen, key), rules, extractors).drop("content", *key)
    if stored is None:
        return parsed
    known = stored.select(*[c for c in parsed.columns if c != "entries"]).join(
        counted.select("content_sha256", "entries"), "content_sha256", "left")
    return parsed.unionByName(known.withColumn("entries", F.coalesce("entries", F.lit(0).cast("long"))))


def with_results(entries: DataFrame, results: DataFrame) -> DataFrame:
    """``entries`` with the stored parse results of their content, as :func:`parse_documents` gives them."""
    keyed = entries.withColumn("content_sha256", F.sha2("content", 256)).drop("content")
    return keyed.join(results.drop("entries"), "content_sha256", "left").withColumn(
        "text_status", F.coalesce("text_status", F.lit("parse_failed"))).drop("content_sha256")
