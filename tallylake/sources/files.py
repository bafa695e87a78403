"""Hadoop FileSystem helpers that work with local, HDFS and object store paths."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, regexp_replace, url_decode


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` matching ``pattern``, or an empty list if the folder is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing and renaming a hidden temp file. The path must not exist yet."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be created.")


def create_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only pass folders that the calling job created during the current run."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.delete(hadoop_path, True) and file_system.exists(hadoop_path):
        raise OSError(f"{path} could not be removed.")


def require_format(spark: SparkSession, folders: Iterable[str], suffix: str) -> None:
    """Validate that all data files end in ``suffix``: one file in another format makes the whole table unreadable."""
    existing_paths = [folder for folder in folders if exists(spark, folder)]
    if file_path := next(
        (folder for folder in existing_paths if is_file(spark, folder)), None
    ):
        raise ValueError(f"{file_path} is a single file; nothing can be added to it.")
    if existing_paths:
        listing_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(existing_paths)
        )
        if (
            unexpected_file := listing_df.select("path")
            .where(~col("path").endswith(suffix))
            .first()
        ):
            raise ValueError(
                f"The table may hold only {suffix} files, but holds {unexpected_file.path}."
            )


def object_key(spark: SparkSession, root: str) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, root)
    depth = file_system.makeQualified(hadoop_path).depth()
    encoded_key = regexp_replace(
        "_metadata.file_path", f"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return url_decode(regexp_replace(encoded_key, re.escape("+"), "%2B"))
