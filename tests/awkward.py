"""Sample tables with injected data quality issues. All corrupted values are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

from keelbook.schemas import SOURCES
from tests.support import read_sources, sample_folder, write_sources

_CORRUPTION_RATE = 0.04
_PROTECTED_COLUMNS = {
    "row_no",
    "byte_offset",
    "raw_line",
    "file_no",
    "file_name",
    "file_bytes",
}
_PADDING = [
    " ",
    "\t",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE} ",
]
_TEXTS = [
    None,
    "",
    " \t",
    "n/a",
    " NONE ",
    "sts",
    "STS",
    'a "b", c\nd\\',
    "Ünï",
    "\N{SHIP}",
    "~",
]
_NUMBERS = [
    "5.",
    ".5",
    "1,5",
    "-1e3",
    "1e999",
    "nan",
    "inf",
    "1_000",
    "12d",
    "0x10",
    "٣",
    "0",
    ",",
]
_TIMES = [
    "2023-03-12 02:30",
    "2023-02-30 10:00",
    "2023-01-05 24:30",
    "2023-01-05T10:00:5",
    "2023-01-05T10:00:60",
    "2023-01-05T10:00:07.25+04:00",
    "2023-01-05 10:005",
    "2023-01-05x",
    "2023-1-5 10:00",
]
_DOUBLES = [None, float("nan"), float("inf"), float("-inf"), 0.0, -2.0]

# Columns skewed by assigning the same value to a third of the rows.
_SKEWED_COLUMNS = {
    "voyages": ("imo_number", "vessel_name", "charterer"),
    "port_costs": ("voyage_id",),
    "bunker_stems": ("voyage_id", "bunker_port"),
    "demurrage_claims": ("voy_ref",),
}


def write_dirty_sources(
    output_dir: Path, scale_factor: str = "sf0.001", seed: int = 7
) -> str:
    """Copy the sample tables, adding hot keys, duplicates, padding, nulls and malformed values."""
    rng = random.Random(seed)
    tables = read_sources(sample_folder(scale_factor))
    for name, columns in _SKEWED_COLUMNS.items():
        hot_key_row = next(
            row for row in tables[name] if all(row[column] for column in columns)
        )
        for row in tables[name][::3]:
            row.update({column: hot_key_row[column] for column in columns})
    hot_key_voyage = tables["voyages"][0]
    for row in tables["open_positions"][::3]:
        row.update(
            vessel=hot_key_voyage["vessel_name"], charterer=hot_key_voyage["charterer"]
        )
    for dataset in SOURCES:
        rows = tables[dataset.name]
        if _PROTECTED_COLUMNS.issuperset(dataset.columns):
            continue
        duplicates = rng.sample(rows, len(rows) // 20)
        rows += [{**row, "row_no": 10**12 + 7 * n} for n, row in enumerate(duplicates)]
        for row in rows:
            for column, data_type in dataset.columns.items():
                if column not in _PROTECTED_COLUMNS and rng.random() < _CORRUPTION_RATE:
                    row[column] = _corrupt_value(
                        rng, row[column], data_type, column, dataset
                    )
        rng.shuffle(rows)
    return write_sources(output_dir, tables)


def _corrupt_value(
    rng: random.Random, value: object, data_type: str, column: str, dataset
) -> object:
    if data_type == "double":
        return rng.choice(_DOUBLES)
    if data_type != "string":
        return None
    if value and rng.random() < 0.5:
        return rng.choice(_PADDING) + value + rng.choice(["", *_PADDING])
    if column in dataset.numbers:
        return rng.choice(_NUMBERS)
    return rng.choice(_TIMES if column in dataset.times else _TEXTS)
