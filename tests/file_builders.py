"""Build CSV files and workbooks as test input for the source readers."""

from __future__ import annotations

import csv
import io
import string
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

from keelbook.schemas import SOURCES
from keelbook.sources import exports, workbooks

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML that follows a cell's address attribute, such as `t="e"><v>#REF!</v>`."""


def csv_bytes(columns: Sequence[str], rows: Iterable[Mapping]) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode("utf-8-sig")


def workbook_bytes(sheets: Mapping[str, Mapping[int, Sequence]]) -> bytes:
    """Build an XLSX workbook from each sheet's rows, keyed by row number.

    Text is stored in the shared strings table, and `None` cells are omitted.
    """
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = map(
            render_cell,
            (f"{letter}{row_no}" for letter in string.ascii_uppercase),
            values,
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def render_relationships(relationships: Mapping[str, tuple[str, str]]) -> str:
        entries = [
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in relationships.items()
        ]
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = {}
    sheet_elements = []
    relationships = {"texts": ("sharedStrings", "/xl/texts.xml")}
    for n, (name, rows) in enumerate(sheets.items()):
        body = "".join(
            [
                "<sheetData>",
                *(render_row(*entry) for entry in rows.items()),
                "</sheetData>",
            ]
        )
        parts[f"xl/{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}">{body}</worksheet>'
        )
        sheet_elements.append(f'<sheet name="{name}" r:id="tab{n}"/>')
        relationships[f"tab{n}"] = ("worksheet", f"{n}.xml")
    parts["xl/texts.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(sheet_elements)}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(relationships)
    parts["_rels/.rels"] = render_relationships(
        {"book": ("officeDocument", "xl/workbook.xml")}
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def tracker_bytes(tables: Mapping[str, Sequence[Mapping]]) -> bytes:
    """Build a tracker workbook with a title in row 1, headers in row 3 and data from row 4."""
    sheets = {}
    for sheet in workbooks.SHEETS:
        records = tables.get(sheet.dataset.name, [])
        rows = [[record.get(name) for name in sheet.labels] for record in records]
        header = [label.title() for label in sheet.labels.values()]
        sheets[sheet.name] = {1: ["Desk copy"], 3: header, **dict(enumerate(rows, 4))}
    return workbook_bytes(sheets)


def make_delivery(file_no: int, suffix: str, content: bytes) -> dict:
    return {
        "file_no": file_no,
        "file_name": f"d{file_no:06d}{suffix}",
        "file_bytes": content,
    }


def write_exports(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the datasets in their source systems' export formats, with CSV columns reversed."""
    output_dir.mkdir(parents=True)
    non_csv_datasets = {
        "broker_lines",
        "inbox_files",
        *(sheet.dataset.name for sheet in workbooks.SHEETS),
    }
    for dataset in SOURCES:
        if dataset.name not in non_csv_datasets:
            columns = [name for name in reversed(dataset.columns) if name != "row_no"]
            content = csv_bytes(columns, tables[dataset.name]).replace(
                b"rate_month", b"month", 1
            )
            name = f"{dataset.name}.csv".replace(
                "flat_rates.csv", exports.FLAT_RATES_EXPORT
            )
            (output_dir / name).write_bytes(content)
    log_text = "".join(f"{line['raw_line']}\n" for line in tables["broker_lines"])
    (output_dir / exports.BROKER_LOG).write_text(log_text, encoding="utf-8")
    (output_dir / exports.TRACKER_WORKBOOK).write_bytes(tracker_bytes(tables))
    return str(output_dir)
