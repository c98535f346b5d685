"""Atomic publishing of output directories on any file system Spark can write to.

Output is written to a hidden temporary directory and then renamed, so the final path never holds
partial output. Like Spark's streaming checkpoints, this requires atomic rename and a single writer
per output. Published directories are never overwritten or deleted.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import SparkSession

VERSION = "version"

# Empty marker file that identifies a directory written by ``republish``.
_REPUBLISHED_MARKER = "_republished"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_path_signature(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Return (size in bytes, file count, modification time), or ``None`` if the path is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return summary.getLength(), summary.getFileCount(), modified_at


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def publish(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary directory to write to, and atomically rename it to ``path`` on success."""
    fs, target = resolve_hadoop_path(spark, path)
    temp_dir = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f".draft-{uuid.uuid4().hex}"
    )
    _, source = resolve_hadoop_path(spark, temp_dir)
    try:
        yield temp_dir
        if fs.exists(target):
            raise FileExistsError(f"{path} is already published")
        if not fs.rename(source, target):
            raise OSError(f"could not rename {temp_dir} to {path}")
    except BaseException:
        fs.delete(source, True)
        raise


@contextmanager
def republish(spark: SparkSession, path: str) -> Iterator[str]:
    """Like ``publish``, but replace the previous output so the latest is always at ``path``.

    The previous output is archived in the hidden sibling directory ``.<name>.superseded`` for a
    retention job to delete. A non-empty directory not written by ``republish`` is left untouched
    and raises ``FileExistsError``.
    """
    fs, target = resolve_hadoop_path(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    target_exists = fs.exists(target)
    has_content = target_exists and len(fs.listStatus(target))
    if has_content and not exists(spark, f"{path}/{_REPUBLISHED_MARKER}"):
        raise FileExistsError(f"{path} holds files that this job did not write")
    with publish(spark, path) as temp_dir:
        yield temp_dir
        write_text(spark, f"{temp_dir}/{_REPUBLISHED_MARKER}", "")
        if target_exists:
            archive_dir = posixpath.join(parent, f".{name}.superseded")
            next_version = max(list_versions(spark, archive_dir), default=-1) + 1
            _, archive_path = resolve_hadoop_path(
                spark, get_version_path(archive_dir, next_version)
            )
            if not (
                fs.mkdirs(archive_path.getParent()) and fs.rename(target, archive_path)
            ):
                raise OSError(f"could not set {path} aside")


def get_version_path(folder: str, version: int) -> str:
    """Return the path of the given version of ``folder``."""
    return f"{folder}/{VERSION}={version}"


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """List the published versions of ``folder`` in ascending order."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    name_parts = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(
        int(version) for prefix, _, version in name_parts if prefix == VERSION
    )


def publish_version(spark: SparkSession, folder: str) -> AbstractContextManager[str]:
    """Like ``publish``, but write to the next version of ``folder``."""
    return publish(
        spark,
        get_version_path(folder, max(list_versions(spark, folder), default=-1) + 1),
    )


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version of ``folder``."""
    versions = list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return get_version_path(folder, versions[-1])
