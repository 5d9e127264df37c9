"""Expressions that pull text out of stored HTML pages.

Pages arrive as one string per fetch. Extraction runs as JVM regular
expressions: comments and scripts are removed first (tables quoted inside them
must not count), then elements are cut out in document order, each up to its own
end, so a table or list inside another one does not cut the outer one short.

Only decoding character references (``&amp;``, ``&#263;``) needs Python's
``html.unescape``; it runs as an Arrow-batched pandas UDF over the short
extracted name strings (never whole pages), leaving strings without '&' as
they are.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whichever opens first ends first: a script may hold "<!--" and a comment "<script".
HIDDEN = r"(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)"
THEAD = r"(?is)<thead\b.*?</thead\s*>"
ROW_START = r"(?i)<tr\b"
FIRST_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)(?:</t[hd]\s*>|<t[hd]\b|</tr\s*>|$)"
LINK_TEXT = r"(?is)<a\b[^>]*>(.*?)</a\s*>"
TAG = r"<[^>]*>"
EDGE_SPACE = r"(?U)^\s+|\s+$"


@F.pandas_udf(T.StringType())
def _unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def visible_markup(col: Column | str) -> Column:
    """The page without HTML comments and script elements."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, HIDDEN, "")


def _elements(col: Column, name: str, containers: str) -> Column:
    """Array of the elements called ``name`` in document order, with what is nested in
    them. ``containers`` are the elements that can hold another ``name``: one that opens
    inside an element must close before the element can end. Without an end tag an
    element ends where its container does, at the latest with the page.
    """
    pattern = rf"(?i)</?(?:{name}|{containers})\b[^>]*>"
    tags, texts = F.regexp_extract_all(col, F.lit(pattern), 0), F.split(col, pattern, -1)

    def opens(tag: Column) -> Column:
        return tag.rlike(rf"(?i)\A<(?:{containers})\b")

    def step(tag: Column) -> Column:
        return F.when(opens(tag), 1).when(tag.rlike(rf"(?i)\A</(?:{containers})\b"), -1).otherwise(0)

    # The depth before each tag and behind the last.
    depths = F.aggregate(tags, F.array(F.lit(0)), lambda found, tag: F.array_append(found, F.element_at(found, -1) + step(tag)))
    pieces = F.transform(tags, lambda tag, i: F.concat(tag, F.get(texts, i + 1)))
    spots = F.transform(tags, lambda tag, i: F.struct(i.alias("i"), opens(tag).alias("opens"), F.get(depths, i).alias("depth")))

    def element(i: Column) -> Column:
        ends = F.filter(spots, lambda spot: (spot["i"] > i) & ~spot["opens"] & (spot["depth"] == F.get(depths, i + 1)))
        end = F.coalesce(F.get(ends, 0)["i"], F.size(tags))
        return F.array_join(F.slice(pieces, i + 1, end - i), "")

    begins = F.filter(spots, lambda spot: F.get(tags, spot["i"]).rlike(rf"(?i)\A<{name}\b"))
    return F.transform(begins, lambda spot: element(spot["i"]))


def tables(col: Column) -> Column:
    """Array of the page's <table> elements, in document order."""
    return _elements(col, "table", "table")


def body_rows(table: Column) -> Column:
    """Array of a table's <tr> elements outside <thead>."""
    without_head = F.regexp_replace(table, THEAD, "")
    return F.slice(F.split(without_head, ROW_START), 2, 1 << 30)


def first_cell(row: Column) -> Column:
    """Inner markup of the first th/td cell of a row ('' when there is none)."""
    return F.regexp_extract(row, FIRST_CELL, 1)


def list_items(col: Column) -> Column:
    """Array of the page's <li> elements, in document order."""
    return _elements(col, "li", "ul|ol")


def link_texts(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(LINK_TEXT), 1)


def clean_text(col: Column) -> Column:
    """Tags removed, character references decoded, surrounding white space trimmed."""
    return F.regexp_replace(_unescape(F.regexp_replace(col, TAG, "")), EDGE_SPACE, "")
