"""String helpers: resource path segments, the host of a URI and text made comparable."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Host of a URI: an optional scheme or "//", optional user info, then a bracketed IPv6
# literal or everything up to the first "/", "?", "#" or ":".  It accepts URIs that a strict
# URL parser rejects (no scheme, underscores, spaces).
URI_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"


def path_segment(path: Column, marker: str) -> Column:
    """The path segment after ``/<marker>/`` up to the next ``/``; NULL when absent or empty."""
    return F.nullif(F.regexp_extract(path, f"/{marker}/([^/]*)", 1), F.lit(""))


def strip_space(s: Column) -> Column:
    """``s`` without leading and trailing white space."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


@F.arrow_udf(T.StringType())
def composed(s: pa.Array) -> pa.Array:
    """``s`` in Unicode form NFC, which neither Spark nor Arrow can make (Arrow's own function leaves letters decomposed)."""
    return pa.array([None if text is None else unicodedata.normalize("NFC", text) for text in s.to_pylist()], pa.string())


def folded(s: Column) -> Column:
    """``s`` in lower case and form NFC, each run of Unicode white space one space, none at either end."""
    return F.trim(F.regexp_replace(composed(F.lower(s)), r"(?U)\s+", " "))


def uri_host(uri: Column) -> Column:
    """Best-effort host of a URI, case kept; NULL when none can be found."""
    return F.nullif(F.regexp_extract(strip_space(uri), URI_HOST_PATTERN, 1), F.lit(""))
