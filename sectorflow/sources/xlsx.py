"""Read named columns from one sheet of an XLSX file. Runs inside Spark tasks.

XML elements are matched by local name to support transitional, strict and other namespaces.
"""

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

# Exceptions raised for a corrupt archive, malformed XML or a missing part.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_columns(
    content: bytes, sheet: str, headers: Sequence[str]
) -> list[tuple[str, ...]]:
    """Return the ``headers`` columns as one tuple of strings per row.

    If a header is duplicated, the leftmost column is used.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive, sheet)
        shared_strings = [
            _extract_text(item) for item in _iter_elements(archive, strings_part, "si")
        ]
        rows = (
            _parse_cells(row, shared_strings)
            for row in _iter_elements(archive, sheet_part, "row")
        )
        column_by_header = {
            name: column
            for column, name in sorted(next(rows, {}).items(), reverse=True)
        }
        missing = [header for header in headers if header not in column_by_header]
        if missing:
            raise ValueError(f"sheet {sheet!r} lacks the columns {missing}")
        return [
            tuple(cells.get(column_by_header[header], "") for header in headers)
            for cells in rows
        ]


def _find_parts(archive: zipfile.ZipFile, sheet: str) -> tuple[str, str]:
    relationships = {
        rel.get("Id"): (rel.get("Type", ""), rel.get("Target", ""))
        for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship")
    }
    strings_targets = [
        target
        for rel_type, target in relationships.values()
        if rel_type.endswith("/sharedStrings")
    ]
    for sheet_element in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {_local_name(name): value for name, value in sheet_element.items()}
        if attributes.get("name") == sheet:
            _, target = relationships[attributes["id"]]
            return _resolve_part_name(target), _resolve_part_name(
                strings_targets[0] if strings_targets else "sharedStrings.xml"
            )
    raise ValueError(f"no sheet named {sheet!r}")


def _resolve_part_name(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    if part not in archive.namelist():
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _parse_cells(
    row: ElementTree.Element, shared_strings: Sequence[str]
) -> dict[int, str]:
    cells = {}
    column = 0
    for cell in row.iterfind("{*}c"):
        column = _column_number(cell.get("r", "")) or column + 1
        inline_string = cell.find("{*}is")
        raw_value = cell.findtext("{*}v", "")
        if inline_string is not None:
            cells[column] = _extract_text(inline_string)
        else:
            cells[column] = (
                shared_strings[int(raw_value)]
                if raw_value and cell.get("t") == "s"
                else raw_value
            )
    return cells


def _column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789").upper()
    return sum(
        26**power * (ord(letter) - 64) for power, letter in enumerate(reversed(letters))
    )
