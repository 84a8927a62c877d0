"""Helpers for small metadata files on any Hadoop-compatible file system."""

from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_COMMIT_MARKER_SUFFIX = ".complete"


def write_text(spark: SparkSession, location: str, text: str) -> None:
    fs, path = _resolve(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the file's contents, or None if it does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_version(spark: SparkSession, folder: str, text: str) -> None:
    """Write and commit a new version. If interrupted, the previous version remains the latest."""
    location = f"{folder}/{_latest_version(spark, folder) + 1}"
    write_text(spark, location, text)
    write_text(spark, location + _COMMIT_MARKER_SUFFIX, "")


def read_latest_version(spark: SparkSession, folder: str) -> str | None:
    return read_text(spark, f"{folder}/{_latest_version(spark, folder)}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(path)]


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern such as ``folder/*.csv``."""
    fs, path = _resolve(spark, pattern)
    return bool(fs.globStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def resolve_arrow_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path, for direct file access in tasks.

    Hadoop paths need converting because they are not percent-encoded and use ``s3a://`` for S3.
    """
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _latest_version(spark: SparkSession, folder: str) -> int:
    markers = (
        name
        for name in list_names(spark, folder)
        if name.endswith(_COMMIT_MARKER_SUFFIX)
    )
    return max(
        (int(marker.removesuffix(_COMMIT_MARKER_SUFFIX)) for marker in markers),
        default=0,
    )


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
