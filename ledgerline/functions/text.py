"""Unicode text normalisation.

Spark has no built-in Unicode normalisation (NFKC) or full case folding, so
this one step is a vectorised pandas UDF: Arrow moves whole batches and the
per-value work is a single call into Python's ``unicodedata``. Everything
else about text (tokenising, grouping, counting) stays in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).casefold()


def _fold_and_squeeze(value):
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).casefold().split())


@F.pandas_udf(T.StringType())
def nfkc_casefold(values: pd.Series) -> pd.Series:
    """NFKC normal form, then full Unicode case folding (e.g. ß -> ss)."""
    return values.map(_fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def nfkc_casefold_squeezed(values: pd.Series) -> pd.Series:
    """As :func:`nfkc_casefold`, with surrounding white space removed and
    inner runs of white space collapsed to one space."""
    return values.map(_fold_and_squeeze, na_action="ignore")


# Maximal runs of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(col: Column) -> Column:
    """Array of the word runs of a string column (Java regex, JVM side)."""
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)
