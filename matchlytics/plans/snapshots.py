"""Complete publishes of several tables that readers see all at once or not at all.

Each publish writes its tables into a folder of its own, which nothing ever changes
again.  One empty file then makes it the current one: its name holds a number, one above the
last, and the publish's folder.  File systems and object stores create an empty file in one step, so a
reader finds either the old publish or the new one, never a mixture.  A publish that stops
earlier leaves only a folder that nobody reads.

A reader keeps the folder it found, and goes on reading the same rows however many publishes follow.
Old folders are not removed here: :func:`superseded` lists them for whoever knows when the last reader is done.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from matchlytics.plans.publish import hadoop_path, run_concurrently

VERSIONS, MARKS = "versions", "current"


def _marks(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and folder name of every complete publish, the current one last."""
    fs, folder = hadoop_path(spark, f"{root.rstrip('/')}/{MARKS}")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    split = [name.split("-", 1) for name in names if not name.startswith(("_", "."))]
    return sorted((int(number), version) for number, version in split)


def _version_folder(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{VERSIONS}/{version}"


def publish_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> str:
    """Write ``tables`` under ``root`` and make them the current publish; returns its folder's name.

    Call it again after a stop.  Of two publishes that end at the same moment, one becomes
    current, whole.
    """
    version = uuid.uuid4().hex
    folder = _version_folder(root, version)
    run_concurrently(lambda item: item[1].write.parquet(f"{folder}/{item[0]}"), list(tables.items()))
    number = max((number for number, _ in _marks(spark, root)), default=0) + 1
    fs, mark = hadoop_path(spark, f"{root.rstrip('/')}/{MARKS}/{number:012d}-{version}")
    if not fs.createNewFile(mark):
        raise OSError(f"could not create {mark.toString()}")
    return version


def current_version(spark: SparkSession, root: str) -> str:
    """The folder name of the current publish under ``root``; ``LookupError`` if there is none."""
    marks = _marks(spark, root)
    if not marks:
        raise LookupError(f"nothing has been published under {root}")
    return marks[-1][1]


def read_snapshot(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    """All tables of one publish, the current one by default.

    Call this once for a set of queries, so that all of them see the same publish.
    """
    folder = _version_folder(root, version or current_version(spark, root))
    fs, path = hadoop_path(spark, folder)
    names = sorted(status.getPath().getName() for status in fs.listStatus(path))
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}


def create_views(spark: SparkSession, root: str, prefix: str = "") -> str:
    """Name the tables of the current publish for this session's SQL; returns the publish's folder name."""
    version = current_version(spark, root)
    for name, table in read_snapshot(spark, root, version).items():
        table.createOrReplaceTempView(f"{prefix}{name}")
    return version


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Folders of complete publishes before the current one, oldest first."""
    return [_version_folder(root, version) for _, version in _marks(spark, root)[:-1]]
