"""Normalisation of dirty categorical labels."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (Python's str.isspace rule): trimming
# with a character set is a plain scan, much cheaper than a Unicode regex.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def strip_blanks(col: Column | str) -> Column:
    """Remove surrounding white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def canonical_label(col: Column | str) -> Column:
    """Trimmed, lower-cased label; NULL or blank becomes NULL."""
    return F.nullif(F.lower(strip_blanks(col)), F.lit(""))
