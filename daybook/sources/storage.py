"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches the string representation of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = re.compile(
    r"(?s)Status\{path=(.*?); isDirectory=(?:true|false; length=(\d+)).*?; modification_time=(\d+)"
)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist.

    Names are fetched from the JVM as one string, since a Py4J call per name takes seconds for a long-running stream.
    """
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    if not paths:
        return []
    return f",{_java_array_to_string(spark, paths)[1:-1]}".split(
        f",{paths[0].getParent().toString()}/"
    )[1:]


def list_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield the path, size and modification time in milliseconds of every file under a folder, breadth-first."""
    for depth in count():
        file_system, pattern = _get_filesystem_and_path(spark, folder + "/*" * depth)
        statuses = _FILE_STATUS_PATTERN.findall(
            _java_array_to_string(spark, file_system.globStatus(pattern))
        )
        yield from (
            (path, int(size), int(modified))
            for path, size, modified in statuses
            if size
        )
        if all(size for _, size, _ in statuses):
            return


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def copy(spark: SparkSession, file: str, new_file: str) -> None:
    """Copy a file to a path that does not exist yet."""
    source = _get_filesystem_and_path(spark, file)
    target = _get_filesystem_and_path(spark, new_file)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(*source, *target, False, False, spark._jsc.hadoopConfiguration())


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    file_system, path = _get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri))
    return file_system.getFileStatus(path).getLen()


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file. Fails if it exists, so two writers cannot both claim it."""
    file_system, path = _get_filesystem_and_path(spark, file)
    file_system.create(path, False).close()


def reserve_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return ``<folder>/<name>`` after checking that writing there can only overwrite daybook output.

    The first run creates a marker file beside the table. An existing path with no marker raises ``FileExistsError``.
    """
    path = f"{folder}/{name}"
    marker = f"{folder}/_written/{name}"
    if not _exists(spark, marker):
        if _exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by a daybook job and will not be replaced"
            )
        touch(spark, marker)
    return path


def _java_array_to_string(spark: SparkSession, array: JavaObject | None) -> str:
    return getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(array)


def _exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def _get_filesystem_and_path(
    spark: SparkSession, location: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
