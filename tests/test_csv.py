"""Raw match CSV parsing against a plain-Python parse of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from matchlytics.schemas import MATCHES, SOURCE_SCHEMAS
from matchlytics.sources.csv_files import cell_rejections, load_csv_tables, parse_lines_typed, read_typed_csv
from matchlytics.sources.tables import read_table

INTEGER = re.compile(r"^[+-]?[0-9]+$")
LIMITS = {"int": 2**31, "bigint": 2**63}

def _int(text, kind):
    if text is None or not INTEGER.match(text):
        return None
    value = int(text)
    return value if -LIMITS[kind] <= value < LIMITS[kind] else None


def _date(text, lenient):
    if text is None:
        return None
    layouts = [(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d")]
    if lenient:
        layouts += [(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%m/%d/%Y"), (r"^[0-9]{8}$", "%Y%m%d")]
    for rx, fmt in layouts:
        if re.match(rx, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def expected_rows(lines: list[tuple[str, int, str]], lenient: bool) -> list[tuple]:
    return sorted(expected_by_line(lines, lenient), key=repr)


def expected_by_line(lines: list[tuple[str, int, str]], lenient: bool) -> list[tuple]:
    out = []
    for _, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        fields = (fields + [None] * 17)[:17]
        row = []
        for f, cell in zip(MATCHES.fields, fields):
            cell = None if cell == "" else cell
            if lenient and cell == "NULL":
                cell = None
            kind = f.dataType.simpleString()
            if kind in LIMITS:
                row.append(_int(cell.strip() if (lenient and cell is not None) else cell, kind))
            elif kind == "date":
                row.append(_date(cell, lenient))
            else:
                row.append(cell)
        out.append(tuple(row))
    return out


# Made up for the test: odd lines a raw export may hold.
ODD_FILE = [
    "Match_Sk,Match_Id,Team1,Team2,Match_Date,Season_Year,Venue_Name,City_Name,Country_Name,"
    "Toss_Winner,Match_Winner,Toss_Name,Win_Type,Outcome_Type,Manofmatch,Win_Margin,Country_Id\r",
    "1,10,A,B,2012-04-18,2012,\"Far Ground, East\",X,Y,A,NULL,bat,runs,Result,,  7,1\r",
    "+2,x11,A,B,4/18/2012,2012,V,X,Y,A,B,field,runs,Result,NULL, 12,99999999999\r",
    "3,12,A,B,20120418,2012,V\r",
    '5,"",A,B,"",2012,"",X,Y,A,B,bat,runs,Result,M,"",1\r',
    "",
    "4,13,A,B,2012-02-30,2012,V,X,Y,A,B,bat,runs,Result,M,5,1,extra,cells\r",
    "4,13,A,B,2012-02-30,2012,V,X,Y,A,B,bat,runs,Result,M,5,1,extra,cells\r",
]


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [("odd.csv", i + 1, line) for i, line in enumerate(ODD_FILE)]
    return rows, spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("lenient", [False, True])
def test_line_parse_matches_plain_python(odd_lines, lenient):
    rows, df = odd_lines
    got = sorted((tuple(r) for r in parse_lines_typed(df, lenient=lenient).collect()), key=repr)
    assert got == expected_rows(rows, lenient)


@pytest.mark.parametrize("lenient", [False, True])
def test_file_read_matches_line_parse(spark, odd_lines, tmp_path, lenient):
    rows, df = odd_lines
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "odd.csv").write_text("\n".join(ODD_FILE) + "\n", newline="")
    got = sorted((tuple(r) for r in read_typed_csv(spark, str(folder), lenient=lenient).collect()), key=repr)
    assert got == expected_rows(rows, lenient)


def test_lenient_keeps_every_default_value_but_placeholders(odd_lines):
    # The text NULL is kept by the default rules in string columns and read as NULL leniently.
    rows, _ = odd_lines
    for strict, lenient in zip(expected_by_line(rows, False), expected_by_line(rows, True)):
        for a, b in zip(strict, lenient):
            assert a is None or a == "NULL" or a == b


def test_rejections_match_plain_python(odd_lines):
    rows, df = odd_lines
    got = {(r.column_name, r.rejected) for r in cell_rejections(df).collect()}
    assert got == {
        ("match_id", 1),
        ("match_date", 4),
        ("win_margin", 2),
        ("country_id", 1),
        ("field_count", 3),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_rejections_on_the_shipped_lines(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_table(spark, base, "match_csv_lines")
    rows = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    want: dict[tuple[str, str], int] = {}
    for file_name, line_no, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) != 17:
            want[(file_name, "field_count")] = want.get((file_name, "field_count"), 0) + 1
        for f, cell in zip(MATCHES.fields, fields):
            kind = f.dataType.simpleString()
            if cell == "" or kind == "string":
                continue
            ok = _int(cell, kind) is not None if kind in LIMITS else _date(cell, False) is not None
            if not ok:
                want[(file_name, f.name)] = want.get((file_name, f.name), 0) + 1
    got = {(r.file_name, r.column_name): r.rejected for r in cell_rejections(lines).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("lenient", [False, True])
def test_line_parse_on_the_shipped_lines(spark, folder, lenient):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_table(spark, base, "match_csv_lines")
    rows = sorted(((r.file_name, r.line_no, r.line) for r in lines.collect()), key=lambda r: (r[0], r[1]))
    got = sorted((tuple(r) for r in parse_lines_typed(lines, lenient=lenient).collect()), key=repr)
    assert got == expected_rows(rows, lenient)


def test_flags_decimals_and_doubled_quotes(spark, tmp_path):
    """Cells made up for the test."""
    (tmp_path / "x.csv").write_text(
        'Flag,Amount,Name\ntrue,1.50,"a ""q"" b"\n1,1e3,plain\nyes, 7,\nFALSE,-2,x\n', encoding="utf-8"
    )
    schema = StructType.fromDDL("flag boolean, amount decimal(10,2), name string")
    strict = [tuple(r) for r in read_typed_csv(spark, str(tmp_path), schema).collect()]
    assert strict == [(True, Decimal("1.50"), 'a "q" b'), (None, None, "plain"), (None, None, None), (False, Decimal(-2), "x")]
    lenient = [tuple(r)[:2] for r in read_typed_csv(spark, str(tmp_path), schema, lenient=True).collect()]
    assert lenient == [(True, Decimal("1.50")), (True, Decimal(1000)), (True, Decimal(7)), (False, Decimal(-2))]


def test_five_tables_load_from_csv(spark, sf0001, tmp_path):
    for name in SOURCE_SCHEMAS:
        file = "Match.csv" if name == "matches" else f"{name}.csv"
        read_table(spark, sf0001, name).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(str(tmp_path / file))
    loaded = load_csv_tables(spark, str(tmp_path), {"matches": "Match.csv"}).as_dict()
    for name, frame in loaded.items():
        source = read_table(spark, sf0001, name)
        assert frame.schema == source.schema and frame.count() == source.count()
    assert loaded["ball_by_ball"].exceptAll(read_table(spark, sf0001, "ball_by_ball")).isEmpty()
