"""Read the landing folder as one row per file.

Spark's CSV reader applies one header to every file in a scan and maps fields by position. Upstream senders reorder,
add and omit columns between files, so each file is read as text and later parsed against its own header.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart.filesystem import FileEntry, exists, qualify_path, list_files, escape_glob

log = logging.getLogger(__name__)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, a stream ignores files over a week older than the newest one, which could drop late-arriving files.
MAX_FILE_AGE = "36500d"


class Landing(Protocol):
    """Source of landed files for batch jobs: a landing folder or its archive."""

    path: str

    def files(self) -> DataFrame:
        """Return the ``file_name``, ``modified_at`` and ``content`` of each file."""

    def listing(self) -> DataFrame:
        """Return the ``file_name`` and ``modified_at`` of each file, plus any columns :meth:`open` needs to find it."""

    def open(self, selected_files: DataFrame) -> DataFrame | None:
        """Return :meth:`files` for a subset of the listing with minimal extra I/O, or None if the subset is empty."""


def file_stream_reader(
    spark: SparkSession, schema: str, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file in a folder once, regardless of its age on arrival."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


@dataclass(frozen=True)
class LandingFolder:
    """A folder of small UTF-8 CSV files whose modification times are used as arrival times.

    Files starting with ``_`` or ``.`` are treated as in progress and ignored until renamed. Empty files count as
    landed, but Spark's readers skip them, so they are picked up from a directory listing.
    """

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """Return one row per file. A file is opened only if ``content`` is used and it passes any time filter."""
        return self._scan([str(self.path)]).union(self.empty_files())

    def empty_files(self) -> DataFrame:
        """Return the rows of :meth:`files` for zero-byte files."""
        return self._describe(
            self._unopened([entry for entry in self._entries() if not entry.size])
        )

    def listing(self) -> DataFrame:
        """Return the ``file_name``, ``modified_at``, ``path`` and ``length`` of each file."""
        return self._describe(self._unopened(self._entries()), "path", "length").drop(
            "content"
        )

    def open(self, selected_files: DataFrame) -> DataFrame | None:
        """Read the selected files. Their paths are collected to the driver, which already held the full listing."""
        entries = selected_files.select(
            "path", "length", F.unix_millis("modified_at")
        ).collect()
        if not entries:
            return None
        empty_files = self._describe(
            self._unopened([FileEntry(*entry) for entry in entries if not entry.length])
        )
        paths = [escape_glob(entry.path) for entry in entries if entry.length]
        return self._scan(paths).union(empty_files) if paths else empty_files

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows of :meth:`files`, emitting each non-empty file once.

        Without recursive lookup, one name with a glob character, such as ``sales[1].csv``, makes Spark's file source
        duplicate all other files in its micro-batch. Lookup is therefore recursive, with subfolders filtered out.
        """
        reader = file_stream_reader(self.spark, BINARY_FILE_SCHEMA, max_files_per_batch)
        files = (
            reader.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(str(self.path))
        )
        relative_path = F.substr(
            "path", F.lit(len(qualify_path(self.spark, self.path)) + 2)
        )
        return self._describe(files.filter(~relative_path.contains("/")))

    def _entries(self) -> list[FileEntry]:
        if not exists(self.spark, self.path):
            raise FileNotFoundError(f"no landing folder at {self.path}")
        visible_entries = []
        for entry in list_files(self.spark, self.path):
            if not entry.path.rpartition("/")[2].startswith(("_", ".")):
                visible_entries.append(entry)
            elif entry.path.lower().endswith(".csv"):
                log.warning(
                    "%s is hidden, and is not loaded until it is renamed", entry.path
                )
        return visible_entries

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._describe(self.spark.read.format("binaryFile").load(paths))

    def _unopened(self, entries: Sequence[FileEntry]) -> DataFrame:
        modified_micros = [1000 * entry.modified_millis for entry in entries]
        columns = {
            "path": pa.array([entry.path for entry in entries], pa.string()),
            "modificationTime": pa.array(modified_micros, pa.timestamp("us", "UTC")),
            "length": pa.array([entry.size for entry in entries], pa.int64()),
        }
        return self.spark.createDataFrame(pa.table(columns)).withColumn(
            "content", F.lit("")
        )

    def _describe(self, files: DataFrame, *extra_columns: str) -> DataFrame:
        return files.select(
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").alias("modified_at"),
            F.col("content").cast("string"),
            *extra_columns,
        )
