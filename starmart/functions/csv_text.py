"""Split RFC 4180 CSV text into records and fields.

All quantifiers are possessive, so long fields cannot overflow the regex stack. A quote opens a quoted field
only at the start of a field, so a stray quote (such as an inch mark) does not consume the following records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName

BYTE_ORDER_MARK = r"\x{FEFF}"
QUOTED_CONTENT = r'(?:[^"]++|"")*+'
QUOTED_FIELD = rf'(?<![^,\r\n{BYTE_ORDER_MARK}])"{QUOTED_CONTENT}"'
RECORD = rf'(?!\A{BYTE_ORDER_MARK})(?:[^"\r\n]++|{QUOTED_FIELD}|")++'
FIELD_AND_COMMA = rf'"?+((?<="){QUOTED_CONTENT}|[^,]*+)"?,'
OUTER_WHITE_SPACE = r"(?U)\A\s++|\s++\z"


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(text, F.lit(RECORD), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them. Empty fields become null."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(FIELD_AND_COMMA), 1
    )
    fields = F.when(F.contains(record, F.lit('"')), regex_fields).otherwise(
        F.split(record, ",")
    )
    return F.transform(
        fields,
        lambda field: F.when(field != "", F.replace(field, F.lit('""'), F.lit('"'))),
    )


def header_names(text: ColumnOrName) -> Column:
    """Extract column names from the first non-empty record: trimmed, lowercased, with dots replaced by underscores.

    Returns an empty array if the text has no records. A leading byte order mark is ignored.
    """

    def normalize(name: Column) -> Column:
        trimmed = F.regexp_replace(F.coalesce(name, F.lit("")), OUTER_WHITE_SPACE, "")
        return F.translate(F.lower(trimmed), ".", "_")

    header = F.regexp_extract(text, RECORD, 0)
    return F.when(header != "", F.transform(split_fields(header), normalize)).otherwise(
        F.array()
    )
