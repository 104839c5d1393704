"""Publishing enriched tables: Parquet folders, managed tables and external tables.

Three sinks, each safe to rerun after a stop part way:

* **Parquet folders** are overwritten whole (Spark's commit protocol keeps
  uncommitted files out of sight), optionally as a fixed number of files.
  A single-file publish repartitions to one partition instead of coalescing,
  so everything upstream still runs in parallel and only the write is serial.
* **Managed tables** are replaced row for row.  Columns the new rows lack are
  kept as NULL (an additive schema merge); a column whose type changes is
  rejected before anything is written.  The default format is Parquet: no
  transactional table format is assumed, so a replace is not atomic across
  readers, but a rerun always converges to the new rows: the table is
  created once, empty, and its rows are replaced with ``INSERT OVERWRITE``,
  so a stopped write leaves it registered.  (Spark will not create a managed
  table over a non-empty folder, so the publish job gives each new database
  a fresh folder; see ``plans.league.ensure_database``.)
* **External tables** are created once.  If the catalog knows the table,
  nothing happens.  If the location already holds data files, they are
  registered as they are, never overwritten.  Otherwise the rows are written
  to a hidden folder inside the location, whose files move up once all are
  there, and only then is the table registered.  A run that finds such a
  finished folder completes the move; an unfinished one stays hidden.  Rows
  added to the location later become visible after a refresh.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ------------------------------------------------------------------- storage


def hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds anything other than hidden (``_``/``.``) entries."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    return any(
        not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p)
    )


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of visible data files directly inside ``path``."""
    fs, p = hadoop_path(spark, path)
    return sum(
        1
        for st in fs.listStatus(p)
        if st.isFile() and not st.getPath().getName().startswith(("_", "."))
    )


def write_parquet(
    df: DataFrame, path: str, files: int | None = None, partition_by: list[str] | None = None
) -> None:
    """Replace the Parquet folder at ``path`` with ``df``.

    ``files`` fixes the number of output files (per partition folder when
    ``partition_by`` is given) through a shuffle, keeping upstream stages
    parallel; by default every task writes its own file.
    """
    out = df.repartition(files) if files else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# ------------------------------------------------------------- equal contents


def fingerprint(df: DataFrame) -> tuple:
    """Row count and hash sum: equal for the same rows in any order, repeats included."""
    hashes = F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")
    return tuple(df.agg(F.count("*"), F.sum(hashes)).first())


def same_rows(a: DataFrame, b: DataFrame, derived: Mapping[str, list[str]] | None = None) -> bool:
    """Whether two tables with the same columns hold the same rows, repeats included.

    ``derived`` maps a column to those that determine it.  It is compared together with them only, after
    everything else, so a join that adds it moves a few columns, or none if the rest already differs.
    """
    derived = derived or {}
    column_sets = [[c for c in a.columns if c not in derived], *([*keys, c] for c, keys in derived.items())]
    return all(fingerprint(a.select(*names)) == fingerprint(b.select(*names)) for names in column_sets)


def folder_holds(
    spark: SparkSession, path: str, df: DataFrame, derived: Mapping[str, list[str]] | None = None
) -> bool:
    """Whether the Parquet folder at ``path``, not partitioned by columns, already holds exactly the rows of ``df``."""
    if not has_data_files(spark, path) or not data_file_count(spark, path):
        return False
    try:
        stored = spark.read.parquet(path)
        return stored.dtypes == df.dtypes and same_rows(df, stored, derived)
    except Exception:  # what can't be read or compared is to be written anew
        return False


def table_holds(spark: SparkSession, table: str, df: DataFrame) -> bool:
    """Whether the catalog's ``table`` already has exactly the columns and rows of ``df``."""
    if not spark.catalog.tableExists(table):
        return False
    try:
        refresh_table(spark, table)
        stored = spark.table(table)
        return sorted(stored.dtypes) == sorted(df.dtypes) and same_rows(df, stored)
    except Exception:  # what can't be read or compared is to be written anew
        return False


# ------------------------------------------------------------ managed tables


def merged_frame(old_schema, df: DataFrame) -> DataFrame:
    """``df`` laid out as the old columns (NULL where missing) followed by its new ones.

    Raises ``TypeError`` when a column present in both has a different type.
    """
    new = {f.name: f for f in df.schema.fields}
    conflicts = [
        f"{f.name}: {f.dataType.simpleString()} -> {new[f.name].dataType.simpleString()}"
        for f in old_schema.fields
        if f.name in new and new[f.name].dataType != f.dataType
    ]
    if conflicts:
        raise TypeError("column types conflict with the published table: " + ", ".join(conflicts))
    old_names = {f.name for f in old_schema.fields}
    kept = [
        F.col(f.name) if f.name in new else F.lit(None).cast(f.dataType).alias(f.name)
        for f in old_schema.fields
    ]
    added = [F.col(f.name) for f in df.schema.fields if f.name not in old_names]
    return df.select(*kept, *added)


def publish_managed(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    fmt: str = "parquet",
    keep_columns: bool = True,
    partition_by: list[str] | None = None,
) -> None:
    """Replace the rows of managed table ``table`` with ``df``.

    A missing table is first created with ``df``'s schema and no rows; the
    rows then always go in with an ``INSERT OVERWRITE``.  Unlike a drop and
    re-create, that leaves the table registered when a write stops part
    way, so the next run simply overwrites it.  With ``keep_columns`` (the
    default) columns of the table that ``df`` lacks stay, filled with NULL,
    and new columns are added to the table first; a column whose type
    changed is rejected before anything is written.  Only the table's schema
    is read, never its rows.  ``partition_by`` applies when the table is
    created and lays it out in folders by those columns.
    """
    if not keep_columns:
        writer = df.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        return
    if not spark.catalog.tableExists(table):
        # Kept with the table: inserts replace all partitions, whatever a session's own mode is.
        writer = df.limit(0).write.format(fmt).option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
    existing = spark.table(table).schema
    out = merged_frame(existing, df)
    added = [f for f in out.schema.fields if f.name not in existing.fieldNames()]
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
    out.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


# ----------------------------------------------------------- external tables


STAGED, WRITTEN = "_staged-", "_SUCCESS"


def _move_staged_rows(spark: SparkSession, location: str) -> None:
    """Move the files of every completely written staging folder up into ``location``.

    The mark of a complete write goes last, so a stopped move is finished by
    the next call.
    """
    fs, target = hadoop_path(spark, location)
    if not fs.exists(target):
        return

    def move(source, destination: str) -> None:
        if not fs.rename(source, hadoop_path(spark, destination)[1]):
            raise OSError(f"could not move {source.toString()} to {destination}")

    for folder in [st.getPath() for st in fs.listStatus(target) if st.getPath().getName().startswith(STAGED)]:
        mark = hadoop_path(spark, f"{folder.toString()}/{WRITTEN}")[1]
        if not fs.exists(mark):
            continue
        for st in fs.listStatus(folder):
            name = st.getPath().getName()
            if not name.startswith(("_", ".")):
                move(st.getPath(), f"{target.toString()}/{name}")
        move(mark, f"{folder.toString()}/_MOVED")


def _register(spark: SparkSession, table: str, location: str, fmt: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} LOCATION '{location}'")


def create_external_once(
    spark: SparkSession, table: str, location: str, rows: DataFrame, fmt: str = "parquet"
) -> str:
    """Create external table ``table`` at ``location`` from ``rows`` unless it exists.

    Returns what happened: ``"exists"`` (catalog entry present, nothing
    done), ``"registered"`` (files already at the location were adopted
    untouched) or ``"created"`` (rows written, then registered).
    """
    if spark.catalog.tableExists(table):
        return "exists"
    _move_staged_rows(spark, location)  # of an earlier run that stopped
    if has_data_files(spark, location):
        _register(spark, table, location, fmt)
        return "registered"
    writer = rows.write.format(fmt).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(f"{location.rstrip('/')}/{STAGED}{uuid.uuid4().hex[:12]}")
    _move_staged_rows(spark, location)
    _register(spark, table, location, fmt)
    return "created"


def refresh_table(spark: SparkSession, table: str) -> None:
    """Drop cached metadata and file listings of ``table`` so new files are seen."""
    spark.catalog.refreshTable(table)


def run_concurrently(step, items: list) -> None:
    """Run independent ``step(item)`` calls as concurrent Spark jobs; re-raise the first failure.

    Each table's own writes stay in order inside its call, so a failure
    leaves every object either untouched, complete, or about to be replaced
    by the next run.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        for future in [pool.submit(step, item) for item in items]:
            future.result()
