"""Intermediate tables and binary files in the session's shared folder.

Everything goes under the folder that ``spark.checkpoint.dir`` names, so that
any executor can read what another one wrote and a lost executor costs no data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.session import fresh_location

MOST_BROADCAST = 2_000_000  # numbers or short rows of them that a join may send to all tasks


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    This cuts the lineage: whatever reads the result later depends on files
    only, and a recomputed task sees the same rows.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(keys: DataFrame, numbers: int | None = None) -> DataFrame:
    """Mark a stored table of keys for broadcast unless it is too large, so texts need no shuffle.

    ``numbers`` says how many numbers it holds where that isn't a few per row.
    Beyond the bound the join shuffles both sides.
    """
    many = keys.count() if numbers is None else numbers
    return F.broadcast(keys) if many <= MOST_BROADCAST else keys


def open_file_system(uri: str):
    """The pyarrow file system and the path within it for a URI or an absolute path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str, prefix: str = "") -> str:
    """A file name no other task attempt uses; only names that a job returns count as written."""
    return f"{folder}/{prefix}{uuid.uuid4().hex}{suffix}"
