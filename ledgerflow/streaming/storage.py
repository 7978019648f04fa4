"""Removing folders a job made itself (checkpoints and staging of the same run)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def delete_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run.

    Goes through Hadoop's FileSystem so that it works on any cluster store.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def _files(spark: SparkSession, path: str):
    """The Hadoop path with its file system, so that it works on any cluster store."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def mark_finished(spark: SparkSession, path: str) -> None:
    """Marks a folder as Spark does when a write to it is complete."""
    mark, fs = _files(spark, f"{path}/_SUCCESS")
    fs.create(mark, True).close()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder was completed."""
    mark, fs = _files(spark, f"{path}/_SUCCESS")
    return fs.exists(mark)


def finished_parts(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """``N``, ``B`` and the folder of each ``v=N/bucket=B`` under ``path`` whose version was written completely."""

    def names(pattern: str) -> list[str]:
        pattern_path, fs = _files(spark, f"{path}/{pattern}")
        return [status.getPath().toString() for status in fs.globStatus(pattern_path) or []]

    finished = {name.rsplit("/", 1)[0] for name in names("v=*/_SUCCESS")}
    parts = []
    for folder in names("v=*/bucket=*"):
        version, bucket = folder.rsplit("/", 2)[-2:]
        if folder.rsplit("/", 1)[0] in finished:
            parts.append((int(version[2:]), int(bucket[7:]), folder))
    return parts
