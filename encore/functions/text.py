"""Text helpers: byte lengths, region and platform codes, tolerant match keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .._col import as_col


def utf8_bytes(c) -> Column:
    """Length of a string in UTF-8 bytes (not characters)."""
    return F.octet_length(as_col(c))


def region_code(location) -> Column:
    """Text after the last comma of a location, trimmed of white space; NULL without a comma."""
    loc = as_col(location)
    return F.when(F.instr(loc, ",") > 0, strip_blank(F.substring_index(loc, ",", -1)))


def platform_of(user_agent) -> Column:
    """Text after the first '(' of a user agent up to the next ';' or ')', trimmed."""
    ua = as_col(user_agent)
    after = F.substring(ua, F.instr(ua, "(") + 1, 1 << 30)
    return F.when(F.instr(ua, "(") > 0, strip_blank(F.regexp_extract(after, r"^([^;)]*)", 1)))


def strip_blank(c) -> Column:
    """Remove leading and trailing white space (Unicode white space, not only spaces)."""
    return F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")


def _nfc_udf():
    # Built as a nested function so it travels to the Python workers by value and they
    # need nothing from this package.
    def normalize_nfc(s: pd.Series) -> pd.Series:
        return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
    return F.pandas_udf(normalize_nfc, T.StringType())


def nfc(c) -> Column:
    """Unicode NFC normalisation (a vectorised pandas UDF; Spark has no built-in for it)."""
    return _nfc_udf()(as_col(c))


def match_key(c) -> Column:
    """Tolerant text key: NFC-normalised, outer white space removed, inner runs of white
    space collapsed to one space, lower-cased. Apply it to distinct values, not to every row,
    since NFC runs in Python."""
    collapsed = F.regexp_replace(nfc(as_col(c)), r"(?U)\s+", " ")
    return F.lower(strip_blank(collapsed))
