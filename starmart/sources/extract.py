"""Read raw exports and write landing batches as RFC 4180 CSV files."""

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starmart.filesystem import escape_glob, read_head
from starmart.schema import normalize_name

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Number of records per landing batch.
RECORDS_PER_FILE = 200

# Matches a file's first non-empty record and its line separator, which must fit within HEADER_BYTES.
HEADER_PATTERN = re.compile(
    r'[\r\n]*+((?:(?<![^,\r\n])"(?:[^"]|"")*+"|[^\r\n])*+)(\r\n|\r|\n|)'
)
HEADER_BYTES = 2**16


def read_extract(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Read an export as string columns named after its header. Raise if its part files have different headers.

    Each part's line separator (LF, CRLF or CR) is detected from its header, and quoted line breaks are preserved.
    This requires one task per part. If no field contains a line break, set ``splittable`` to split large parts.
    """
    part_paths = [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    headers = set()
    paths_by_line_sep = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for part_path, (names, line_sep) in zip(
            part_paths, pool.map(partial(_read_header, spark), part_paths)
        ):
            if names:
                headers.add(names)
                paths_by_line_sep[line_sep].append(escape_glob(part_path))
    if len(headers) != 1:
        raise ValueError(
            f"the parts of {path} must have one header, but have {len(headers)} different ones"
        )
    (names,) = headers
    # Disambiguate empty or duplicate column names by appending the column index.
    columns = (
        name if name and names.count(name) == 1 else f"{name}_{index}"
        for index, name in enumerate(names)
    )
    reader = spark.read.schema(
        StructType([StructField(column, StringType()) for column in columns])
    )
    reader.options(**CSV_DIALECT, multiLine=not splittable)
    return reduce(
        DataFrame.union,
        (
            reader.csv(paths, lineSep=line_sep)
            for line_sep, paths in paths_by_line_sep.items()
        ),
    )


def _read_header(spark: SparkSession, part_path: str) -> tuple[tuple[str, ...], str]:
    """Return a part file's normalized column names and line separator."""
    head = read_head(spark, part_path, HEADER_BYTES)
    header, line_sep = HEADER_PATTERN.match(
        head.decode("utf-8-sig", "replace")
    ).groups()
    if not line_sep and len(head) == HEADER_BYTES:
        raise ValueError(
            f"the header of {part_path} does not end within {HEADER_BYTES} bytes"
        )
    return tuple(map(normalize_name, next(csv.reader([header])))), line_sep or "\n"


def write_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new export with one part file per task."""
    df.write.options(**CSV_DIALECT).csv(path)


def export_batches(
    df: DataFrame, folder: str, max_records: int = RECORDS_PER_FILE
) -> None:
    """Append ``df`` to a folder as uniquely named files, each with a header and at most ``max_records`` records."""
    if max_records < 1:
        raise ValueError("a file holds at least one record")
    df.write.options(**CSV_DIALECT, maxRecordsPerFile=max_records).mode("append").csv(
        folder
    )
