"""Column expressions for text. Whitespace means the six ASCII whitespace characters; a word is a run of any others."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def has_words(text: ColumnOrName) -> Column:
    return null_to_empty(text).rlike(WORD)


def lines(text: ColumnOrName) -> Column:
    """Split text on line feeds. Null and empty text both yield a single empty line."""
    return F.split(null_to_empty(text), "\n")


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # On ASCII text, ``lower`` is equivalent to ``translate`` and many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
