"""String expressions: white-space cleaning and Unicode normalisation of names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regular expressions; (?U) makes \s match every Unicode white-space character.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """The string without leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (Spark has no built-in normalisation)."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def canonical_name(col: Column | str) -> Column:
    """NFC, trimmed, inner white-space runs made one space, case kept; empty becomes NULL."""
    cleaned = F.regexp_replace(strip_space(nfc(_col(col))), _INNER_SPACE, " ")
    return F.when(cleaned != "", cleaned)
