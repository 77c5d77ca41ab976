"""Test helpers for building small inputs and comparing results."""

import csv
import io
import math
import zipfile
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorflow import RawFiles
from sectorflow.definitions import load_definition
from sectorflow.ingest import concordance, customs, use_classes
from sectorflow.landing import TABLE_SCHEMAS


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema and a list of tuples."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_parquet_table(path, schema, rows):
    """Write a single Parquet file from a DDL schema and a list of tuples."""
    pq.write_table(_to_arrow_table(schema, rows), path)


def read_file_bytes(folder):
    """Return the bytes of every file under a folder, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def count_new_rows(folder, existing_paths):
    """Count the rows in the Parquet part files under a folder, excluding ``existing_paths``."""
    new_paths = set(Path(folder).rglob("part-*.parquet")) - set(existing_paths)
    return sum(pq.read_metadata(path).num_rows for path in new_paths)


def run_duckdb_query(folder, sql):
    """Run a DuckDB query against a landing folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_definition(folder, name):
    """Run the named SQL definition against a landing folder and return an Arrow table."""
    return run_duckdb_query(folder, load_definition(name))


def _strip_timezone(cell):
    return cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell


def as_tuples(rows):
    """Convert Spark, Arrow or Python rows to tuples, with timestamps as naive UTC datetimes."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(map(_strip_timezone, row)) for row in rows]


def _row_sort_key(row):
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    floats = (cell for cell in row if isinstance(cell, float))
    return non_floats, [
        (True, 0.0) if math.isnan(cell) else (False, cell) for cell in floats
    ]


def _cells_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def assert_rows_equal(actual, expected):
    """Assert that two results contain the same rows, ignoring order.

    Floats are compared with a relative tolerance, so zeros must match exactly.
    """
    if isinstance(expected, pa.Table):
        actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
        assert actual.column_names == expected.column_names
        sort_keys = [(name, "ascending") for name in expected.column_names]
        if actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
            return
    actual, expected = (
        sorted(as_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_cells_match, got, wanted)
        ), f"{got} != {wanted}"


def write_raw_files(landing, folder):
    """Export a landing folder as the raw CSV and JSON input files for a rebuild."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)

    def write_csv(name, header_to_column):
        rows = pq.read_table(f"{landing}/{name}.parquet")
        column_to_header = {
            column: header for header, column in header_to_column.items()
        }
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_NOTNULL)
            writer.writerow(
                column_to_header.get(column, column) for column in rows.column_names
            )
            writer.writerows(as_tuples(rows))
        return str(folder / f"{name}.csv")

    for name, _, body in as_tuples(pq.read_table(f"{landing}/mapping_files.parquet")):
        (folder / name).write_text(body, encoding="utf-8")
    return RawFiles(
        customs=write_csv("customs_lines", customs.CSV_COLUMNS),
        bound_rates=write_csv("bound_rate_lines", {}),
        concordance=write_csv("hs_cpc_links", concordance.CSV_COLUMNS),
        correlations=write_csv("hs_correlations", use_classes.SHEET_COLUMNS),
        use_map=str(folder / "end_use.json"),
        sector_map=str(folder / "sectors_default.json"),
    )


def build_xlsx(sheets, inline=False, namespace="urn:made-up:sheets"):
    """Build an XLSX file as bytes. ``sheets`` maps sheet names to rows; None cells are omitted."""
    shared_strings = []

    def render_cell(value, address):
        if value is None:
            return ""
        if isinstance(value, int):
            return f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{value}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{value[:1]}</t></r><r><t>{value[1:]}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(values, row_number):
        cells = (
            render_cell(value, f"{letter}{row_number}")
            for letter, value in zip("ABCDEFGH", values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:

        def write_part(name, root, children):
            xmlns_attrs = f'xmlns="{namespace}" xmlns:r="{namespace}:links"'
            archive.writestr(
                f"xl/{name}", f"<{root} {xmlns_attrs}>{''.join(children)}</{root}>"
            )

        indexed_sheets = list(enumerate(sheets))
        for index, name in indexed_sheets:
            rows = (
                render_row(values, row_number)
                for row_number, values in enumerate(sheets[name], 1)
            )
            write_part(
                f"tabs/{index}.xml", "worksheet", ["<sheetData>", *rows, "</sheetData>"]
            )
        sheet_entries = (
            f'<sheet name="{name}" r:id="s{index}"/>' for index, name in indexed_sheets
        )
        relationships = (
            f'<Relationship Id="s{n}" Target="/xl/tabs/{n}.xml"/>'
            for n, _ in indexed_sheets
        )
        write_part(
            "workbook.xml", "workbook", ["<sheets>", *sheet_entries, "</sheets>"]
        )
        write_part("_rels/workbook.xml.rels", "Relationships", relationships)
        write_part("sharedStrings.xml", "sst", shared_strings)
    return buffer.getvalue()
