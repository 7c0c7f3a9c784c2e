"""Decode XLSX workbooks into rows of strings, since Spark has no built-in XLSX data source."""

from __future__ import annotations

import io
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

from keelbook.functions.text import WHITESPACE

ENTRIES = pa.schema(
    {
        "file_no": pa.int64(),
        "sheet": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)

_ROWS_PER_BATCH = 1_000
_LAST_SHEET_COLUMN = 16_384
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")


def decode_workbooks(shares: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of `file_no`, `file_bytes`, `share` and `shares` into `ENTRIES` batches."""
    entries = (
        (file_no.as_py(), *entry)
        for batch in shares
        for file_no, *values in zip(*batch.columns)
        for entry in _entries(*[value.as_py() for value in values])
    )
    while chunk := list(islice(entries, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=ENTRIES)


def _entries(content: bytes, shard_index: int, shares: int) -> Iterator[tuple]:
    """Yield (sheet, row number, cells, error) for the file, then for one shard's sheets and rows.

    Sheets are split across `shares` shards. Rows are streamed, so if an error entry follows, the
    caller must discard the rows already yielded.
    """
    yield None, None, None, None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            sheets, shared_strings = _open_workbook(package)
            for sheet, part in islice(sheets.items(), shard_index, None, shares):
                yield sheet, None, None, None
                for row_no, cells in _iter_sheet_rows(package, part, shared_strings):
                    yield sheet, row_no, cells, None
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise anything from a zlib error to a KeyError.
        yield None, None, None, f"{type(error).__name__}: {error}"


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    rels_xml = package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _open_workbook(package: zipfile.ZipFile) -> tuple[dict[str, str], list[str]]:
    """Return a mapping of sheet names to package parts, and the shared strings table."""
    workbook_part = _read_relationships(package, "")["officeDocument"]
    rels = _read_relationships(package, workbook_part)
    sheets = {
        sheet.attrib["name"]: rels[rel_id]
        for sheet in _iter_elements(package, workbook_part, "sheet")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
    if "sharedStrings" not in rels:
        return sheets, []
    return sheets, [
        _extract_text(item)
        for item in _iter_elements(package, rels["sharedStrings"], "si")
    ]


def _iter_elements(package: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _find_children(parent: Element, tag: str) -> list[Element]:
    """Find children by tag in the parent's namespace, which differs between XLSX variants."""
    return parent.findall(parent.tag[: parent.tag.find("}") + 1] + tag)


def _iter_sheet_rows(
    package: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, list[str | None]]]:
    row_no = 0
    for row in _iter_elements(package, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        cell_values, column = {}, 0
        for cell in _find_children(row, "c"):
            letters = cell.get("r", "").rstrip(string.digits)
            column = _column_number(letters) if letters else column + 1
            if value := _cell_value(cell, shared_strings).strip(WHITESPACE):
                cell_values[column] = value
        if cell_values:
            yield row_no, [
                cell_values.get(number) for number in range(1, max(cell_values) + 1)
            ]


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    if number > _LAST_SHEET_COLUMN:
        raise ValueError(f"column {letters} lies outside the sheet")
    return number


def _cell_value(cell: Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, _find_children(cell, "is")))
    raw_value = "".join([value.text or "" for value in _find_children(cell, "v")])
    if cell_type == "s" and raw_value:
        return shared_strings[int(raw_value)]
    if cell_type == "b" and raw_value:
        return "TRUE" if raw_value == "1" else "FALSE"
    return raw_value


def _extract_text(item: Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic guides."""
    runs = (item, *_find_children(item, "r"))
    text = "".join(
        [node.text or "" for run in runs for node in _find_children(run, "t")]
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
