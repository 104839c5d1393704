"""Typed reads of raw match CSV files, bound by position.

Raw exports carry a header whose names differ in case from the schema, CRLF
line endings, quoted fields holding commas, short and long lines, and cells
such as ``NULL``, `` 7`` or ``4/18/2012``.  Files are read with Spark's CSV
reader as text cells (header skipped per file, quotes removed, missing
trailing fields NULL, extra fields dropped), and each cell is then converted
by the rules below with built-in expressions, so a bad cell turns into NULL
without disturbing the rest of its row.

Default rules: an empty field is NULL; integer cells must be an optional sign
and digits; date cells must be ``yyyy-MM-dd``; string cells are verbatim.
Lenient rules additionally read the text ``NULL`` as NULL in every column,
trim blanks around numbers, and accept ``M/d/yyyy`` and ``yyyyMMdd`` dates.
Every value the default rules produce is also produced by the lenient ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructType

from matchlytics.schemas import MATCHES, SOURCE_SCHEMAS
from matchlytics.sources.tables import Tables

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Accepted date layouts: the default one first, then the lenient extras.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
]
NULL_PLACEHOLDER = "NULL"


def text_schema(schema: StructType) -> StructType:
    """The same column names, every column a string."""
    return StructType([f.__class__(f.name, StringType(), True) for f in schema.fields])


def convert_cell(cell: Column, target, lenient: bool = False) -> Column:
    """One text cell converted to ``target`` type by the default or lenient rules.

    An empty field is NULL whether or not it was quoted.  By default a flag is the
    word true or false, and a decimal has digits and at most one point; the lenient
    rules take whatever Spark can cast, such as ``1``, ``yes`` or ``1e3``.
    """
    cell = F.when(cell != "", cell)
    if lenient:
        cell = F.when(cell != NULL_PLACEHOLDER, cell)
    if isinstance(target, (IntegerType, LongType)):
        text = F.trim(cell) if lenient else cell
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))
    if isinstance(target, DateType):
        layouts = DATE_LAYOUTS if lenient else DATE_LAYOUTS[:1]
        return F.coalesce(
            *(F.when(cell.rlike(rx), F.try_to_date(cell, fmt)) for rx, fmt in layouts)
        )
    if isinstance(target, StringType):
        return cell
    if lenient:
        return F.trim(cell).try_cast(target)
    if isinstance(target, BooleanType):
        return F.when(F.lower(cell).isin("true", "false"), cell.try_cast(target))
    return F.when(cell.rlike(DECIMAL_TEXT), cell.try_cast(target))


def convert_cells(
    texts: DataFrame, schema: StructType, lenient: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """The columns ``keep`` as they are, and ``schema``'s converted from text to their types."""
    return texts.select(
        *keep,
        *(convert_cell(F.col(f.name), f.dataType, lenient).alias(f.name) for f in schema.fields),
    )


def read_csv_cells(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every data line of every CSV file under ``path`` as text cells named by ``schema``.

    The first line of each file is a header and is skipped whatever its
    names; columns bind by position.  Empty lines are skipped.
    """
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .schema(text_schema(schema))
        .csv(path)
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType = MATCHES, lenient: bool = False
) -> DataFrame:
    """Typed scan of the CSV files under ``path`` (one output row per data line)."""
    return convert_cells(read_csv_cells(spark, path, schema), schema, lenient)


def load_csv_tables(
    spark: SparkSession, folder: str, files: dict[str, str] | None = None, lenient: bool = False
) -> Tables:
    """The five league tables from CSV files or folders under ``folder``.

    ``files`` maps a table to its name there, for example ``{"matches": "Match.csv"}``;
    the default is ``<table>.csv``.
    """
    names = {name: f"{name}.csv" for name in SOURCE_SCHEMAS} | (files or {})
    return Tables(
        **{
            name: read_typed_csv(spark, f"{folder.rstrip('/')}/{names[name]}", schema, lenient)
            for name, schema in SOURCE_SCHEMAS.items()
        }
    )


# ------------------------------------------------------------ raw line tables


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of a raw line table (``file_name, line_no, line``).

    Drops a trailing carriage return, the first line of each file (the
    header) and empty lines.
    """
    text = F.regexp_replace("line", "\r$", "")
    return lines.select("file_name", "line_no", text.alias("line")).where(
        (F.col("line_no") != 1) & (F.col("line") != "")
    )


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_lines(lines: DataFrame, schema: StructType = MATCHES) -> DataFrame:
    """Text cells of each data line, by position, after ``file_name``, ``line_no``, ``line`` and ``fields`` (their count)."""
    cells = F.from_csv(F.col("line"), text_schema(schema).simpleString(), {"mode": "PERMISSIVE", "escape": '"'})
    return data_lines(lines).select(
        "file_name", "line_no", "line", field_count(F.col("line")).alias("fields"), cells.alias("c")
    ).select("file_name", "line_no", "line", "fields", "c.*")


def cell_rejections(lines: DataFrame, schema: StructType = MATCHES) -> DataFrame:
    """Per file and column, non-empty cells the default typed parse turns into NULL.

    ``column_name`` is a schema column, or ``field_count`` for lines whose
    number of fields differs from the schema's.  String columns are never
    rejected; only counts above zero are returned.  One aggregate per file
    computes every column's count, which is then unpivoted.
    """
    parsed = parse_lines(lines, schema)
    checked = [f for f in schema.fields if not isinstance(f.dataType, StringType)]
    counts = parsed.groupBy("file_name").agg(
        *(
            F.count_if(
                (F.col(f.name) != "") & convert_cell(F.col(f.name), f.dataType).isNull()
            ).alias(f.name)
            for f in checked
        ),
        F.count_if(F.col("fields") != len(schema.fields)).alias("field_count"),
    )
    names = [f.name for f in checked] + ["field_count"]
    long = counts.unpivot("file_name", names, "column_name", "rejected")
    return long.where(F.col("rejected") > 0)


def parse_lines_typed(lines: DataFrame, schema: StructType = MATCHES, lenient: bool = False) -> DataFrame:
    """Typed rows of a raw line table, as :func:`read_typed_csv` gives for the same files."""
    return convert_cells(parse_lines(lines, schema), schema, lenient)
