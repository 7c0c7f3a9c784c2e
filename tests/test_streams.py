"""Streaming job tests for late data, restarts and batch replays, using synthetic messages."""

import json
import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keelbook import schemas
from keelbook.streaming.accounts import ClaimExposure, InvoiceMatching, PortSpend
from keelbook.streaming.brokers import BrokerMessages, BrokerSessions
from keelbook.streaming.job import LandingZone
from keelbook.streaming.trackers import TrackerWorkbooks
from tests.file_builders import tracker_bytes
from tests.support import arrow_table, collect_tuples
from tests.worked_example import make_bill, invoice, voyage


class StreamHarness:
    """Run streaming jobs from a landing folder to a target, restarting the job on every run."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def land(self, dataset, *rows):
        folder = self.folder / dataset.name
        folder.mkdir(exist_ok=True)
        file_name = f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(dataset, rows), folder / file_name)

    def run(self, kind):
        job = kind(self.spark, str(self.folder / "target"))
        job.catch_up(LandingZone(self.spark, str(self.folder), files_per_batch=1))
        return job

    def crash_and_resume(self, kind):
        """Fail between a batch's write and its checkpoint commit, then restart to replay it."""

        class FailingJob(kind):
            def process(self, batch_df, batch_id):
                super().process(batch_df, batch_id)
                raise RuntimeError("planned stop")

        with pytest.raises(StreamingQueryException, match="planned stop"):
            self.run(FailingJob)
        return self.run(kind)


@pytest.fixture
def harbour(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_log_line(
    offset, message_id, time, sender="a@b.example", subject="hello", day="03-12"
):
    message = {
        "message_id": message_id,
        "received_at": f"2023-{day} {time}",
        "from": sender,
    }
    raw_line = json.dumps({**message, "subject": subject, "body": ""})
    return {"byte_offset": offset, "raw_line": raw_line}


def make_timestamp(hour, minute, second=0):
    return datetime(2023, 3, 12, hour, minute, second)


def test_deduplicates_messages_keeping_lowest_offset(harbour):
    truncated = {"byte_offset": 8, "raw_line": "{"}
    harbour.land(
        schemas.BROKER_LINES,
        make_log_line(9, "M1", "10:00", subject="resent"),
        truncated,
    )
    assert collect_tuples(harbour.run(BrokerMessages).result(), "subject") == [
        ("resent",)
    ]
    missing_id = make_log_line(3, " ", "10:00")
    harbour.land(
        schemas.BROKER_LINES,
        make_log_line(1, " M1", "02:30"),
        make_log_line(2, "M2", "?"),
        missing_id,
    )
    job = harbour.crash_and_resume(BrokerMessages)
    assert collect_tuples(
        job.result(), "message_id", "received_at", "subject", "deliveries"
    ) == [
        ("M1", make_timestamp(2, 30), "hello", 2),
        ("M2", None, "hello", 1),
    ]
    assert collect_tuples(job.quarantine.read()) == [
        (3, missing_id["raw_line"]),
        (8, "{"),
    ]


def test_late_message_merges_two_sessions(harbour):
    times = ["01:40", "02:40", "03:10:01"]
    harbour.land(
        schemas.BROKER_LINES,
        *[make_log_line(n, f"M{n}", time) for n, time in enumerate(times)],
    )
    assert harbour.run(BrokerSessions).result().count() == 3
    harbour.land(
        schemas.BROKER_LINES,
        make_log_line(4, "late", "02:10", sender=" A@B.example"),
        make_log_line(5, "M0", "01:40:00Z"),
        make_log_line(6, "other", "02:10", sender="c@d.example"),
        make_log_line(7, "nobody", "02:10", sender=" "),
    )
    assert collect_tuples(harbour.crash_and_resume(BrokerSessions).result()) == [
        ("a@b.example", make_timestamp(1, 40), make_timestamp(2, 40), 3),
        ("a@b.example", make_timestamp(3, 10, 1), make_timestamp(3, 10, 1), 1),
        ("c@d.example", make_timestamp(2, 10), make_timestamp(2, 10), 1),
    ]


def test_extends_session_spanning_month_boundary(harbour):
    times = [("03-31", "23:50"), ("04-01", "00:20"), ("04-01", "00:50")]
    harbour.land(
        schemas.BROKER_LINES,
        *[make_log_line(0, time, time, day=day) for day, time in times],
    )
    harbour.run(BrokerSessions)
    harbour.land(schemas.BROKER_LINES, make_log_line(1, "later", "01:20", day="04-01"))
    assert collect_tuples(harbour.run(BrokerSessions).result()) == [
        ("a@b.example", datetime(2023, 3, 31, 23, 50), datetime(2023, 4, 1, 1, 20), 4)
    ]


def test_late_bill_is_aggregated_by_call_month(harbour):
    old_bill = make_bill(
        "P1", "V1", "load", "USD", "10", call_date=date(2021, 1, 31), port="n/a"
    )
    new_bill = {**old_bill, "call_date": date(2024, 6, 1), "canal_transit": "7"}
    harbour.land(
        schemas.PORT_COSTS, old_bill, new_bill, {**old_bill, "call_date": None}
    )
    harbour.run(PortSpend)
    harbour.land(schemas.PORT_COSTS, old_bill, {**old_bill, "currency": "GBP"})
    job = harbour.crash_and_resume(PortSpend)
    assert collect_tuples(job.result()) == [
        ("STS", "2021-01", 2, 100, 0),
        ("STS", "2024-06", 1, 50, 7),
    ]
    assert collect_tuples(job.quarantine.read(), "currency") == [("GBP",), ("USD",)]


def test_restated_claim_retracts_earlier_row(harbour):
    def make_claim(row_no, voyage_ref, counterparty, claimed_usd=None, agreed_usd=None):
        ids = {"row_no": row_no, "voy_ref": voyage_ref, "counterparty": counterparty}
        return {**ids, "claimed_usd": claimed_usd, "agreed_usd": agreed_usd}

    harbour.land(
        schemas.DEMURRAGE_CLAIMS,
        make_claim(1, "V1", "A", "100"),
        make_claim(9, "V2", "B", "100"),
    )
    harbour.land(schemas.DEMURRAGE_CLAIMS, make_claim(5, "V1", "B", agreed_usd="40"))
    harbour.land(
        schemas.DEMURRAGE_CLAIMS,
        make_claim(2, "V2", "A", "1"),
        make_claim(3, "V3", "B"),
    )
    assert collect_tuples(harbour.crash_and_resume(ClaimExposure).result()) == [
        ("B", 3, 1, 40, 72)
    ]


def test_matches_invoices_to_voyages_regardless_of_arrival_order(harbour):
    discharge_date = date(2023, 2, 9)
    deadline = date(2023, 3, 11)
    harbour.land(schemas.VOYAGES, voyage("V1", row_no=1), voyage("V3", row_no=2))
    harbour.land(schemas.FREIGHT_INVOICES, invoice("V2", invoice_date=discharge_date))
    assert collect_tuples(harbour.run(InvoiceMatching).result(), "timely_invoices") == [
        (0,),
        (0,),
    ]
    invoice_dates = [date(2023, 2, 8), deadline, deadline, date(2023, 3, 12), None]
    harbour.land(
        schemas.FREIGHT_INVOICES,
        *[invoice(" V1", invoice_date=day) for day in invoice_dates],
    )
    harbour.land(schemas.VOYAGES, voyage("V2", row_no=3), voyage("V2", row_no=4))
    assert collect_tuples(harbour.crash_and_resume(InvoiceMatching).result()) == [
        (1, "V1", discharge_date, 2, deadline),
        (2, "V3", discharge_date, 0, None),
        (3, "V2", discharge_date, 1, discharge_date),
        (4, "V2", discharge_date, 1, discharge_date),
    ]


def test_selects_latest_workbook_by_file_number(harbour):
    def write_workbook(file_name, *positions):
        (inbox / file_name).write_bytes(tracker_bytes({"open_positions": positions}))

    inbox = harbour.folder / "inbox"
    inbox.mkdir()
    write_workbook(
        "d9_tracker.xlsx", {"voy_ref": "V1", "status": "Fixed"}, {"voy_ref": "V1"}
    )
    harbour.run(TrackerWorkbooks)
    position_with_estimate = {
        "voy_ref": "V1",
        "status": "On subs",
        "est_tce_usd_day": "50,000",
    }
    write_workbook(
        "d2_tracker.xlsx", position_with_estimate, {"vessel": "No reference"}
    )
    os.utime(inbox / "d2_tracker.xlsx", (10**9, 10**9))
    (inbox / "d3_tracker.xlsx").write_bytes(b"cut off")
    (inbox / "d4_tracker.xlsx").touch()
    write_workbook("copy_tracker.xlsx", position_with_estimate)
    write_workbook("d9_again.xlsx", position_with_estimate)
    job = harbour.crash_and_resume(TrackerWorkbooks)
    assert collect_tuples(job.result()) == [("V1", 3, 9, None, 50_000)]
    assert collect_tuples(job.quarantine.read(), "file_no", "file_name") == [
        (None, "copy_tracker.xlsx"),
        (None, "d9_again.xlsx"),
        (3, "d3_tracker.xlsx"),
        (4, "d4_tracker.xlsx"),
    ]
