"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

# Writer option that skips the _SUCCESS marker, for outputs whose completion is tracked another way.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class FileEntry(NamedTuple):
    path: str
    size: int
    modified_millis: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and with its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _list_status(
    spark: SparkSession, folder: str, *getters: str
) -> list[tuple[str, ...]]:
    """Call the given Hadoop ``FileStatus`` getters on each entry in a folder and return the results as strings."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    collection_utils, iterator_utils, transformer_utils = (
        getattr(spark._jvm, f"org.apache.commons.collections4.{kind}Utils")
        for kind in ("Collection", "Iterator", "Transformer")
    )

    # Fetch all values as one delimited string, since a Py4J call per entry would take minutes on a large folder.
    def fetch_values(getter: str) -> list[str]:
        values = collection_utils.collect(
            iterator_utils.getIterator(statuses),
            transformer_utils.invokerTransformer(getter),
        )
        return (
            getattr(spark._jvm, "scala.Predef")
            .genericWrapArray(values.toArray())
            .mkString("\0")
            .split("\0")
        )

    return list(zip(*map(fetch_values, getters))) if len(statuses) else []


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder. A missing folder is treated as empty; other errors propagate."""
    return sorted(
        path.rpartition("/")[2] for (path,) in _list_status(spark, folder, "getPath")
    )


def list_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the files in a folder non-recursively, including the empty and hidden files that Spark's readers skip."""
    entries = _list_status(
        spark, folder, "isFile", "getPath", "getLen", "getModificationTime"
    )
    return [
        FileEntry(path, int(size), int(mtime))
        for is_file, path, size, mtime in entries
        if is_file == "true"
    ]


def read_head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` bytes of a file, after decompression if its extension matches a codec."""
    fs, hadoop_path = _resolve_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(num_bytes)
        )
    finally:
        stream.close()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic even on object stores, and fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()
