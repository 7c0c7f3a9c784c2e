"""Late and corrected port bills, and the voyages that they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from keelbook.operators.keyed import semi_join, last_per_key, union_by_name, drop_nulls


def get_bill_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest incoming record for each bill, if it is newer than any stored version.

    `outcome` is `updated` if the bill was in the ERP extract, and `inserted` otherwise. Stored
    bills track their file and record number, so applying files is idempotent and order-independent.
    """
    version = struct("file_no", "record_no")
    applied_versions = (
        semi_join(existing, incoming, "port_call_id")
        .groupBy("port_call_id")
        .agg(
            F.max(version).alias("applied"),
            bool_or(col("outcome") != "inserted").alias("in_erp"),
        )
    )
    return (
        last_per_key(
            incoming.withColumn("delivery", version), "port_call_id", "delivery"
        )
        .join(applied_versions, "port_call_id", "left")
        .filter(col("applied.file_no").isNull() | (version > col("applied")))
        .withColumn("outcome", when(col("in_erp"), "updated").otherwise("inserted"))
        .select(*existing.columns)
    )


def affected_voyages(bills_before: DataFrame, changed_bills: DataFrame) -> DataFrame:
    """Return the ids of voyages that gain or lose a bill. A correction can move a bill between voyages."""
    replaced_bills = semi_join(bills_before, changed_bills, "port_call_id")
    return (
        drop_nulls(union_by_name([replaced_bills, changed_bills]), "voyage_id")
        .select("voyage_id")
        .distinct()
    )
