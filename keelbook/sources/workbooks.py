"""Read the chartering desk's tracker workbooks into DataFrames.

The sheets are maintained manually: titles appear above the header, and columns are reordered or
removed. Each header is therefore detected by marker labels, and columns are mapped by label for
each file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    length,
    lit,
    lower,
    min_by,
    reverse,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from keelbook import schemas
from keelbook.functions.mapping import explode_records, make_struct
from keelbook.operators.keyed import (
    lookup_join,
    lookup_join_checkpointed,
    union_by_name,
    drop_nulls,
)
from keelbook.operators.staging import typed
from keelbook.session import checkpoint, shuffle_partitions
from keelbook.shipping import ship_library
from keelbook.sources import decoding
from keelbook.sources.deliveries import (
    UNNUMBERED,
    filter_by_suffix,
    unnumbered_files,
    with_file_names,
)

# A workbook's sheets are distributed across tasks, with one task per this many bytes of the file.
_BYTES_PER_SHARE = 128 << 10
_MAX_TASKS_PER_WORKBOOK = 8


@dataclass(frozen=True)
class Sheet:
    """A tracker worksheet definition, with its header markers and column-to-label mapping."""

    name: str
    dataset: schemas.Dataset
    markers: tuple[str, ...]
    labels: Mapping[str, str]


# Tracker worksheets and their lowercase column labels.
OPEN_POSITIONS = Sheet(
    "Open Positions",
    schemas.OPEN_POSITIONS,
    markers=("voy ref (erp)",),
    labels={
        "vessel": "vessel",
        "voy_ref": "voy ref (erp)",
        "charterer": "charterer",
        "load_port": "load port",
        "disch_port": "disch port",
        "grade": "grade",
        "qty_mt": "qty (mt)",
        "ws_rate": "ws rate",
        "est_tce_usd_day": "est. tce ($/d)",
        "status": "status",
        "notes": "notes / internal ref",
    },
)
DEMURRAGE_CLAIMS = Sheet(
    "Demurrage Claims",
    schemas.DEMURRAGE_CLAIMS,
    markers=("voy ref", "claimed (usd)"),
    labels={
        "voy_ref": "voy ref",
        "vessel": "vessel",
        "counterparty": "counterparty",
        "claim_type": "type",
        "claimed_usd": "claimed (usd)",
        "agreed_usd": "agreed (usd)",
        "status": "status",
        "days_outstanding": "days outstanding",
    },
)
BUNKER_BUDGET = Sheet(
    "Bunker Budget",
    schemas.BUNKER_BUDGET,
    markers=("voyage id", "budget mt"),
    labels={
        "voyage_id": "voyage id",
        "vessel": "vessel",
        "grade": "grade",
        "budget_mt": "budget mt",
        "budget_usd_per_mt": "budget $/mt",
        "actual_mt": "actual mt",
        "actual_usd_per_mt": "actual $/mt",
        "variance_usd": "variance $",
    },
)
SHEETS = (OPEN_POSITIONS, DEMURRAGE_CLAIMS, BUNKER_BUDGET)


def _labels() -> Column:
    return transform("cells", lambda cell: lower(cell))


def _is_header(sheet: Sheet) -> Column:
    missing_markers = array_except(lit(list(sheet.markers)), _labels())
    return (col("sheet") == sheet.name) & (size(missing_markers) == 0)


class Workbooks:
    """Decode the delivered `.xlsx` files once and expose several views of their contents.

    The sheets of a large workbook are decoded by separate tasks, which stream their output rows.
    If any part of a workbook is corrupt, all of its rows are excluded.
    """

    def __init__(self, deliveries_df: DataFrame):
        self._deliveries = deliveries_df
        spark = deliveries_df.sparkSession
        files_df = filter_by_suffix(deliveries_df, ".xlsx")
        ship_library(spark)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
        )
        num_splits = least(
            lit(_MAX_TASKS_PER_WORKBOOK),
            floor(length("file_bytes") / _BYTES_PER_SHARE) + 1,
        )
        decoded_df = checkpoint(
            files_df.select(
                "*",
                explode(sequence(lit(0), num_splits - 1)).alias("share"),
                num_splits,
            )
            .repartition(num_partitions, "file_no", "share")
            .mapInArrow(decoding.decode_workbooks, from_arrow_schema(decoding.ENTRIES))
            .repartition("file_no", "row_no")
        )
        errors_df = (
            drop_nulls(decoded_df, "error")
            .groupBy("file_no")
            .agg(F.min("error").alias("error"))
        )
        self._errors = checkpoint(errors_df)
        valid_df = lookup_join_checkpointed(
            decoded_df, self._errors.select("file_no"), "file_no", "left_anti"
        )
        self._entries = union_by_name([valid_df, self._errors])

    def rows(self) -> DataFrame:
        """Return the non-blank rows of every sheet as trimmed cells, starting at column A."""
        return drop_nulls(self._entries, "row_no").drop("error")

    def unreadable(self) -> DataFrame:
        """Return `file_no`, `error` and `file_name` for corrupt or unnumbered files."""
        unnumbered_df = unnumbered_files(self._deliveries, ".xlsx").withColumn(
            "error", lit(UNNUMBERED)
        )
        return union_by_name(
            [with_file_names(self._errors, self._deliveries, ".xlsx"), unnumbered_df]
        )

    def text_table(self, sheet: Sheet) -> DataFrame:
        """Return the rows below the header as strings, using the rightmost of duplicate labels."""
        headers_df = (
            self.rows()
            .where(_is_header(sheet))
            .groupBy("file_no")
            .agg(
                F.min("row_no").alias("header_row"),
                min_by(reverse(_labels()), "row_no").alias("from_right"),
            )
        )
        column_indexes = {}
        for name, label in sheet.labels.items():
            position = array_position("from_right", label)
            column_indexes[name] = when(
                position > 0, size("from_right") - position
            ).cast("int")
        layouts_df = headers_df.select(
            "file_no", "header_row", make_struct(**column_indexes).alias("place")
        )
        data_rows_df = lookup_join(
            self.rows().where(col("sheet") == sheet.name),
            layouts_df,
            "file_no",
            "inner",
            where=col("row_no") > col("header_row"),
        )
        columns = [
            get("cells", col(f"place.{name}")).alias(name) for name in sheet.labels
        ]
        return data_rows_df.select("file_no", "row_no", *columns)

    def table(self, sheet: Sheet) -> DataFrame:
        """Return the rows below the header with numeric columns parsed."""
        return typed(self.text_table(sheet), sheet.dataset)

    def headers(self, sheets: tuple[Sheet, ...] = SHEETS) -> DataFrame:
        """Report the header row or load failure reason for each file and expected sheet.

        `outcome` is `ok`, `no_header`, `no_sheet` or `unreadable`.
        """
        is_header = coalesce(*[when(_is_header(sheet), True) for sheet in sheets])
        header_rows_df = (
            self.rows()
            .where(is_header)
            .groupBy("file_no", "sheet")
            .agg(F.min("row_no").alias("header_row"))
        )

        def build_summary(sheet: Sheet) -> Column:
            matches_sheet = col("sheet") == sheet.name
            header_row = F.min(when(matches_sheet, col("header_row")))
            return make_struct(
                sheet=sheet.name,
                outcome=when(count("error") > 0, "unreadable")
                .when(count_if(matches_sheet) == 0, "no_sheet")
                .when(header_row.isNull(), "no_header")
                .otherwise("ok"),
                header_row=header_row,
                data_rows=count_if(matches_sheet & (col("row_no") > col("header_row"))),
            )

        return (
            lookup_join(self._entries, header_rows_df, ["file_no", "sheet"])
            .groupBy("file_no")
            .agg(explode_records(map(build_summary, sheets)))
        )
