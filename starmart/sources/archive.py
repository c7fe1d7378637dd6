"""Archive of a landing folder, stored as a Parquet table with one row per file.

Millions of small files are slow to list and open. Once they are compacted, a full ingest scans a few large files,
and the landing folder only needs to hold files that have arrived since.
"""

import re
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.filesystem import make_folder
from starmart.schema import FILE_TYPES, to_ddl
from starmart.sources.landing import Landing, LandingFolder
from starmart.sources.table import Table

# Restored files are named ``<arrival time in microseconds>@<URL-encoded name>``.
SEPARATOR = "@"


@dataclass(frozen=True)
class LandingArchive:
    """Landing archive at ``path``. For replays, set ``as_of`` to read only files that arrived before that time."""

    spark: SparkSession
    path: str
    as_of: datetime | None = None

    @property
    def table(self) -> Table:
        return Table(self.spark, self.path, to_ddl(FILE_TYPES))

    def files(self) -> DataFrame:
        """Return one row per archived file."""
        files = self.table.read()
        return files.filter(F.col("modified_at") < self.as_of) if self.as_of else files

    def listing(self) -> DataFrame:
        """Return the ``file_name`` and ``modified_at`` of each archived file."""
        return self.files().drop("content")

    def open(self, selected_files: DataFrame) -> DataFrame | None:
        """Read the selected files, skipping row groups outside their file name or modification time range."""
        modified_micros = F.unix_micros("modified_at")
        min_name, max_name, min_micros = selected_files.agg(
            F.min("file_name"), F.max("file_name"), F.min(modified_micros)
        ).first()
        if min_name is None:
            return None
        in_range = F.col("file_name").between(min_name, max_name) & (
            F.col("modified_at") >= F.timestamp_micros(F.lit(min_micros))
        )
        return self.files().filter(in_range).join(selected_files, "file_name", "semi")

    def add(self, landing: Landing) -> None:
        """Archive files whose names are not in the archive yet. The source files are left in place."""
        if not self.table.exists():
            self.table.append(landing.files().hint("rebalance"))
        elif (
            new_files := landing.open(
                landing.listing().join(self.table.read(), "file_name", "anti")
            )
        ) is not None:
            self.table.append(new_files.hint("rebalance"))


class RestoredFolder(LandingFolder):
    """A landing folder restored from an archive.

    Object stores cannot preserve modification times on copy, so the arrival time is encoded in each file name.
    """

    def restore(self, files: DataFrame) -> None:
        """Write archived files to the folder directly from the tasks that read them.

        Each file is renamed into place once complete, so task retries are safe and readers never see partial files.
        """
        uri = re.sub(r"\As3[an]:", "s3:", make_folder(self.spark, self.path))

        def write_files(batches):
            filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
            for batch in batches:
                for name, content in zip(*batch.columns):
                    temp_path = f"{root}/.{uuid4().hex}"
                    with filesystem.open_output_stream(temp_path) as file:
                        file.write(content.as_buffer())
                    filesystem.move(temp_path, f"{root}/{name.as_py()}")
                yield batch.select(["name"])

        encoded_name = F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A"))
        name = F.concat_ws(SEPARATOR, F.unix_micros("modified_at"), encoded_name)
        files.select(name.alias("name"), "content").mapInArrow(
            write_files, "name string"
        ).count()

    def _describe(self, files: DataFrame, *extra_columns: str) -> DataFrame:
        arrival_micros, encoded_name = (
            F.substring_index("file_name", SEPARATOR, count) for count in (1, -1)
        )
        original_metadata = {
            "file_name": F.url_decode(encoded_name),
            "modified_at": F.timestamp_micros(arrival_micros.cast("bigint")),
        }
        return super()._describe(files, *extra_columns).withColumns(original_metadata)
