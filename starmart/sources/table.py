"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes the target before writing, so a failed write, or a merge that reads its own target,
destroys the table. Here, each write goes to a new version folder and is committed by creating an empty marker file
next to it. Nothing is renamed or deleted, which also suits object stores. Concurrent writers are not supported.

Later versions are grouped into ``shelf-NNNNNN`` subfolders with a fixed number of versions each. An append lists
only the latest subfolder, so its cost does not grow with the table's history.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.filesystem import (
    NO_SUCCESS_FILE,
    create_marker,
    exists,
    join_path,
    list_names,
)
from starmart.operators.columns import union_by_name
from starmart.operators.dedupe import dedupe_by_key
from starmart.operators.joins import null_safe_join

VERSION_FOLDER_PATTERN = re.compile(
    r"v(?P<number>\d{8})-(?P<kind>replace|append|upsert)-[0-9a-f]{8}(?:-(?P<label>[\w-]+))?"
)
ARCHIVE_FOLDER_PATTERN = re.compile(r"shelf-\d{6}")
VERSIONS_PER_SHELF = 256

# Spark's streaming file sink keeps its own log of committed files in this subfolder.
FILE_SINK_LOG = "_spark_metadata"

# Maximum number of upserts merged on read; the next upsert compacts the table first.
MAX_PENDING_UPSERTS = 16

# A log table that a stream appends to is compacted once it has more active versions than this.
MAX_UNFOLDED_APPENDS = 64


@dataclass(frozen=True)
class Version:
    """A single write to a table. Seed data, or Parquet files directly in the table root, count as version 0."""

    folder: str = ""
    number: int = 0
    kind: str = "replace"
    label: str | None = None

    @property
    def marker(self) -> str:
        parent, separator, name = self.folder.rpartition("/")
        return f"{parent}{separator}_{name}.done"

    def position(self, writer_id: str) -> int | None:
        """Return the sequence number if this version has a :func:`numbered_label` for ``writer_id``, else None."""
        label_writer, _, sequence_number = (self.label or "").rpartition("--")
        return (
            int(sequence_number)
            if label_writer == writer_id and sequence_number.isdigit()
            else None
        )


def numbered_label(writer_id: str, sequence_number: int) -> str:
    """Build an append's idempotency label. Sequence numbers must increase, so only a writer's latest is looked up."""
    return f"{writer_id}--{sequence_number}"


class Table:
    """A versioned Parquet table at ``path``. If ``schema`` is omitted, it is inferred from the files.

    ``seed`` is the path to external Parquet data used as the initial contents. It is never copied or modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        seed: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.seed = seed
        # Cache schemas because inferring one from the files triggers a Spark job.
        self._known_schemas: dict[Version, StructType] = {}

    def exists(self) -> bool:
        return self.newest() is not None

    def newest(self) -> Version | None:
        """Return the latest committed version."""
        return next(self._newest_first(), None)

    def labels(self) -> set[str]:
        """Return the labels of all committed appends."""
        return {version.label for version in self._newest_first() if version.label}

    def position(self, writer_id: str) -> int | None:
        """Return the sequence number of the writer's latest :func:`numbered_label`, or None if it has none."""
        sequence_numbers = (
            version.position(writer_id) for version in self._newest_first()
        )
        return next((number for number in sequence_numbers if number is not None), None)

    def stored_schema(self) -> StructType | None:
        """Return the schema of the latest version without opening any other."""
        latest = self.newest()
        return latest and self.read_versions(latest).schema

    def locations(self) -> list[str]:
        """Return the paths of the active versions."""
        return [self._location(version) for version in self._current()]

    def superseded(self) -> list[str]:
        """List the folders of replaced versions and stale uncommitted writes, which a retention policy may expire."""
        active_versions = {
            version.folder: version.number for version in self._current()
        }
        latest_number = max(active_versions.values(), default=0)
        all_versions = (
            version
            for folder, names in self._shelves()
            for version in _parse_versions(folder, names)
        )
        candidate_folders = sorted(
            version.folder
            for version in all_versions
            if version.number <= latest_number
        )
        return [
            join_path(self.path, folder)
            for folder in candidate_folders
            if folder not in active_versions
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        rows = self.read_if_exists()
        if rows is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return rows

    def read_if_exists(self) -> DataFrame | None:
        """Read the current snapshot, or return None if the table does not exist. An unreadable table still raises."""
        active_versions = self._current()
        return self._combine(active_versions) if active_versions else None

    def read_since(self, writer_id: str, position: int | None) -> DataFrame | None:
        """Read only the writer's appends after sequence number ``position``, or return None if there are none."""
        new_versions = []
        for version in self._newest_first():
            if (sequence_number := version.position(writer_id)) is not None:
                if position is not None and sequence_number <= position:
                    break
                new_versions.append(version)
        return self.read_versions(*new_versions) if new_versions else None

    def read_versions(self, *versions: Version) -> DataFrame:
        """Read the given versions, whether or not they are committed."""
        schema = self.schema or self._known_schemas.get(versions[0])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        rows = reader.parquet(*map(self._location, versions))
        self._known_schemas[versions[0]] = rows.schema
        return rows

    def stage(
        self,
        rows: DataFrame,
        kind: str = "replace",
        label: str | None = None,
        **options,
    ) -> Version:
        """Write ``rows`` as an uncommitted version, so that several tables can be committed together."""
        if exists(self.spark, join_path(self.path, FILE_SINK_LOG)):
            raise ValueError(
                f"{self.path} is written by a stream, whose later rows a new version would hide"
            )
        number = (self.newest() or Version()).number + 1
        folder = f"v{number:08d}-{kind}-{uuid4().hex[:8]}" + (
            f"-{label}" if label else ""
        )
        if not VERSION_FOLDER_PATTERN.fullmatch(folder):
            raise ValueError(
                f"a label consists of letters, digits, '_' and '-', unlike {label!r}"
            )
        subfolder_index, offset = divmod(number, VERSIONS_PER_SHELF)
        if offset == 0:
            self._known_schemas.clear()
        version = Version(
            f"shelf-{subfolder_index:06d}/{folder}" if subfolder_index else folder,
            number,
            kind,
            label,
        )
        rows.write.options(**NO_SUCCESS_FILE, **options).parquet(
            self._location(version)
        )
        self._known_schemas[version] = rows.schema
        return version

    def commit(self, version: Version) -> None:
        """Commit a staged version, making it visible to readers."""
        create_marker(self.spark, join_path(self.path, version.marker))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. ``rows`` may be derived from the table itself."""
        self.commit(self.stage(rows))

    def replace_unless_empty(
        self, rows: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> int:
        """Like :meth:`replace`, but leave an existing table unchanged if ``rows`` is empty. Return the row count.

        ``validate`` is called with the staged rows and may raise an error to abort the commit.
        """
        staged_version = self.stage(rows)
        staged_df = self.read_versions(staged_version)
        if validate:
            validate(staged_df)
        row_count = staged_df.count()
        if row_count or not self.exists():
            self.commit(staged_version)
        return row_count

    def write_if_absent(self, rows: DataFrame) -> None:
        """Write the table unless it already exists."""
        if not self.exists():
            self.replace(rows)

    def append(self, rows: DataFrame, label: str | None = None, **options) -> None:
        """Append ``rows`` atomically. ``label`` is an idempotency key: reusing it makes the append a no-op."""
        if label is None or not self._has_label(label):
            self.commit(self.stage(rows, "append", label, **options))

    def compact(self) -> None:
        """Compact many small writes into a single version with well-sized files."""
        self.replace(self.read().hint("rebalance"))

    def fold_appends(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the table, applying ``transform``, once it has too many appends, so readers open fewer files."""
        if len(self._current()) > MAX_UNFOLDED_APPENDS:
            self.replace(transform(self.read()).hint("rebalance"))

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        if any(version.kind == "upsert" for version in versions):
            raise ValueError(
                f"{self.path} has upserts, and must be read as a KeyedTable"
            )
        return self.read_versions(*versions)

    def _location(self, version: Version) -> str:
        return (
            join_path(self.path, version.folder)
            if version.folder
            else self.seed or self.path
        )

    def _has_label(self, label: str) -> bool:
        writer_id, _, sequence_number = label.rpartition("--")
        if not (writer_id and sequence_number.isdigit()):
            return label in self.labels()
        last_committed = self.position(writer_id)
        return last_committed is not None and int(sequence_number) <= last_committed

    def _shelves(self) -> Iterator[tuple[str, list[str]]]:
        """Lazily yield each version group's path prefix and entries, newest first. The oldest is in the table root."""
        names = list_names(self.spark, self.path)
        for subfolder in filter(ARCHIVE_FOLDER_PATTERN.fullmatch, reversed(names)):
            yield f"{subfolder}/", list_names(
                self.spark, join_path(self.path, subfolder)
            )
        yield "", [name for name in names if not ARCHIVE_FOLDER_PATTERN.fullmatch(name)]

    def _newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first, from their commit markers, which remain after the data expires."""
        for prefix, names in self._shelves():
            committed = (
                name[1:].removesuffix(".done")
                for name in reversed(names)
                if name.startswith("_")
            )
            yield from _parse_versions(prefix, committed)
            is_unversioned = (
                not name.startswith(("_", "."))
                and not VERSION_FOLDER_PATTERN.fullmatch(name)
                for name in names
            )
            if not prefix and (self.seed or any(is_unversioned)):
                yield Version()

    def _current(self) -> list[Version]:
        active_versions = []
        for version in self._newest_first():
            active_versions.append(version)
            if version.kind == "replace":
                break
        return active_versions[::-1]


def _parse_versions(prefix: str, names: Iterable[str]) -> list[Version]:
    matches = filter(None, map(VERSION_FOLDER_PATTERN.fullmatch, names))
    return [
        Version(prefix + match[0], int(match["number"]), match["kind"], match["label"])
        for match in matches
    ]


class KeyedTable(Table):
    """A table with merge-on-read upserts, so a stream can update a few members without rewriting the whole table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        seed: str | None = None,
    ):
        super().__init__(spark, path, seed=seed)
        self.keys = tuple(keys)

    def stage_upsert(self, rows: DataFrame) -> Version:
        """Write one row per key, to be inserted or to replace the stored row once it is committed."""
        active_versions = self._current()
        if (
            sum(version.kind == "upsert" for version in active_versions)
            >= MAX_PENDING_UPSERTS
        ):
            self.compact()
        return self.stage(rows, "upsert" if active_versions else "replace")

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace one row per key, writing only those rows."""
        self.commit(self.stage_upsert(rows))

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        base_df = self.read_versions(
            *(version for version in versions if version.kind != "upsert")
        )
        upserts = [
            self.read_versions(version).withColumn("_age", F.lit(-version.number))
            for version in versions
            if version.kind == "upsert"
        ]
        if not upserts:
            return base_df
        latest_df = dedupe_by_key(
            union_by_name(*upserts), self.keys, order_by=["_age"]
        ).drop("_age")
        return union_by_name(
            null_safe_join(base_df, union_by_name(*upserts), self.keys, "anti"),
            latest_df,
        )
