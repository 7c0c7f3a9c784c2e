"""Streaming jobs that deduplicate and sessionize messages from the broker log."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, lower, min_by, sequence, struct

from keelbook import schemas
from keelbook.functions.dates import parse_event_time, month_number
from keelbook.functions.text import trim_to_null
from keelbook.operators import messages
from keelbook.operators.keyed import semi_join, lookup_join, drop_nulls
from keelbook.session import checkpoint, run_concurrently
from keelbook.sources.tables import AppendTable, RollupTable, UpsertTable
from keelbook.streaming.job import (
    LandingZone,
    StreamJob,
    cached,
    get_overlapping_months,
)


def _read_parsed_lines(landing: LandingZone) -> DataFrame:
    return messages.parse_lines(landing.rows(schemas.BROKER_LINES)).withColumns(
        {
            "message_id": trim_to_null("message_id"),
            "received_at": parse_event_time("received_at"),
        }
    )


def _deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    payload = struct("byte_offset", "received_at", "from_addr", "subject", "body")
    return (
        deliveries.groupBy("message_id")
        .agg(
            min_by(payload, "byte_offset").alias("first"),
            F.sum("deliveries").alias("count"),
        )
        .selectExpr("message_id", "first.*", "count AS deliveries")
    )


def _explode_months(sessions_df: DataFrame) -> DataFrame:
    months = sequence(month_number("first_at"), month_number("last_at"))
    return sessions_df.withColumn("month", explode(months))


class BrokerMessages(StreamJob):
    """Deduplicate broker messages, keeping the first logged copy and a delivery count."""

    @cached_property
    def messages(self) -> RollupTable:
        schema = """
            message_id string, byte_offset bigint, received_at timestamp_ntz, from_addr string,
            subject string, body string, deliveries bigint"""
        path = f"{self.target}/messages"
        return RollupTable(
            self.spark, path, schema, ["message_id"], _deduplicate_messages
        )

    @cached_property
    def quarantine(self) -> AppendTable:
        """Quarantine table for lines that are not valid messages or have no message id."""
        return AppendTable(
            self.spark, f"{self.target}/bad_lines", schemas.BROKER_LINES.schema
        )

    def arrivals(self, landing: LandingZone) -> DataFrame:
        return _read_parsed_lines(landing).withColumn("deliveries", lit(1))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("is_message") & col("message_id").isNotNull()
        with cached(batch_df) as lines_df:
            commits = {
                "good": lambda: self.messages.upsert(
                    lines_df.filter(is_valid), batch_id
                ),
                "bad": lambda: self.quarantine.commit(
                    lines_df.filter(~is_valid), batch_id
                ),
            }
            run_concurrently(self.spark, commits)

    def result(self) -> DataFrame:
        return self.messages.read()


class BrokerSessions(StreamJob):
    """Sessionize messages by sender, starting a new session after a gap of over 30 minutes.

    A late message may merge two stored sessions. Each batch reads only the month partitions within
    the session gap of its messages, and writes only the sessions that change.
    """

    gap_seconds = 30 * 60

    @cached_property
    def seen(self) -> AppendTable:
        """Table of processed messages, used to avoid double-counting redeliveries."""
        schema = "message_id string, sender string, sent_at timestamp_ntz"
        path = f"{self.target}/seen_messages"
        return AppendTable(
            self.spark, path, schema, partition_by=month_number("sent_at")
        )

    @cached_property
    def sessions(self) -> UpsertTable:
        """Session table, with one row for each `month` that a session overlaps."""
        schema = """
            month int, sender string, first_at timestamp_ntz, last_at timestamp_ntz,
            messages bigint"""
        path = f"{self.target}/sessions"
        keys = ["month", "sender", "first_at"]
        return UpsertTable(self.spark, path, schema, keys, partition_by=col("month"))

    def arrivals(self, landing: LandingZone) -> DataFrame:
        messages_df = _read_parsed_lines(landing).filter("is_message")
        return messages_df.select(
            "message_id",
            lower(trim_to_null("from_addr")).alias("sender"),
            col("received_at").alias("sent_at"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = self.seen.columns
        previous_batch_id = batch_id - 1
        sent_at = col("sent_at")
        gap = lit(timedelta(seconds=self.gap_seconds))
        with cached(drop_nulls(batch_df, *dedup_keys)) as messages_df:
            months = get_overlapping_months(messages_df, sent_at - gap, sent_at + gap)
            seen_df = self.seen.read(previous_batch_id, months)
            new_df = checkpoint(
                lookup_join(messages_df.distinct(), seen_df, dedup_keys, "left_anti")
            )
        candidate_sessions_df = semi_join(
            self.sessions.read(previous_batch_id, months), new_df, "sender"
        )
        segments_df = messages.extend_sessions(
            candidate_sessions_df.drop("month").distinct(), new_df, self.gap_seconds
        )
        merged_df = _explode_months(messages.merge_session_segments(segments_df))
        superseded_df = _explode_months(segments_df.filter("NOT is_new"))
        commits = {
            "seen": lambda: self.seen.commit(new_df, batch_id),
            "sessions": lambda: self.sessions.upsert(
                merged_df, batch_id, delete=superseded_df
            ),
        }
        run_concurrently(self.spark, commits)

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .filter(col("month") == month_number("first_at"))
            .drop("month")
        )
