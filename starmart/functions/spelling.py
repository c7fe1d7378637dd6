"""Text normalization for matching strings that differ only in case, whitespace or Unicode composition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName

WHITE_SPACE = r"(?U)\s+"


def plain_spelling(text: ColumnOrName) -> Column:
    """Lowercase a string, trim and collapse its whitespace, and apply Unicode NFC normalization.

    Spark has no built-in NFC normalization, so non-ASCII strings go through a pandas UDF for that step.
    """
    normalize_nfc = F.pandas_udf(lambda texts: texts.str.normalize("NFC"), "string")
    cleaned = F.lower(F.trim(F.regexp_replace(text, WHITE_SPACE, " ")))
    return F.coalesce(
        normalize_nfc(F.when(F.octet_length(text) > F.length(text), cleaned)), cleaned
    )
