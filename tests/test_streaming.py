"""Tests that live tables match batch results regardless of arrival order, micro-batch boundaries or restarts."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from acreline.sources.schemas import SCHEMAS, SchemaError, create_empty_df
from acreline.sources.tables import Tables
from acreline.streaming.live_table import read_source_stream
from acreline.streaming.queries import LIVE_TABLES
from tests.support.compare import values
from tests.support.tables import arrow_table, read_tables


class Feed:
    """Test harness for a live table and its landing directory. Each run restarts from the state on disk."""

    def __init__(self, spark, name: str, static_dir: str, base_dir: Path) -> None:
        self.spark = spark
        self.kind = LIVE_TABLES[name]
        self.folder = base_dir
        self.tables = Tables.from_folder(spark, static_dir)
        self.landing = base_dir / f"{self.kind.source}.parquet"
        self.landing.mkdir()

    def deliver(self, *rows: dict) -> "Feed":
        file_index = len(list(self.landing.iterdir()))
        pq.write_table(
            arrow_table(self.kind.source, rows),
            self.landing / f"part-{file_index}.parquet",
        )
        return self

    def live(self):
        return self.kind(self.spark, str(self.folder), self.tables)

    def run(self):
        return self.live().catch_up(
            read_source_stream(
                self.spark, str(self.folder), self.kind.source, files_per_batch=1
            )
        )


def inject_failure_once(
    monkeypatch, target_class: type, method_name: str, fail_after_call: bool
) -> None:
    original = getattr(target_class, method_name)

    def fail_once(*args, **kwargs):
        if fail_after_call:
            original(*args, **kwargs)
        monkeypatch.setattr(target_class, method_name, original)
        raise RuntimeError("stopped")

    monkeypatch.setattr(target_class, method_name, fail_once)


def test_analyst_daily_counts_handles_empty_staff_table(spark, messy_dir, tmp_path):
    feed = Feed(spark, "analyst_daily_counts", messy_dir, tmp_path)
    feed.tables = feed.tables.replacing(staff=create_empty_df(spark, SCHEMAS["staff"]))
    assert feed.deliver(*read_tables(messy_dir)["ownership_rights"]).run().count() == 0


def test_canceled_top_ranked_order_removes_title_until_better_order_arrives(
    spark, empty_dir, tmp_path
):
    feed = Feed(spark, "best_titles", empty_dir, tmp_path)
    arrivals = [
        ("3", "Title Received", [0]),
        ("2", "Title Canceled", []),
        ("2B", "Title Received", []),
        ("1", "Title Ordered", [3]),
    ]
    for order_id, (quality, status, expected) in enumerate(arrivals):
        order_fields = {
            "gis_link": "P",
            "order_type": "Abstract",
            "created_at": "2020-01-01",
        }
        feed.deliver(
            {
                "order_id": order_id,
                "quality": quality,
                "order_status": status,
                **order_fields,
            }
        )
        assert values(feed.run(), "order_id") == expected


def make_right(right_id: int, created_at: str, **overrides) -> dict:
    return {
        "right_id": right_id,
        "created_by_id": 1,
        "created_at": created_at,
        **overrides,
    }


def test_late_event_merges_sessions_across_month_boundary(spark, empty_dir, tmp_path):
    feed = Feed(spark, "analyst_sessions", empty_dir, tmp_path)
    first_right = make_right(1, "2022-01-31 23:40", tract_id=7)
    feed.deliver(
        first_right,
        make_right(2, "2022-02-01 00:40", tract_id=7),
        make_right(3, "2022-02-01 01:10:00.000001"),
    )
    assert values(feed.run(), "right_count") == [1, 1, 1]
    feed.deliver(make_right(4, "2022-02-01 00:10", tract_id=8))
    assert values(feed.run(), "right_count", "tract_count") == [(1, 0), (3, 2)]
    assert values(feed.deliver(first_right).run(), "right_count", "tract_count") == [
        (1, 0),
        (3, 2),
    ]


def test_rights_ingest_stores_all_columns_and_keeps_first_validation_outcome(
    spark, folder_of, tmp_path
):
    feed = Feed(
        spark,
        "rights_ingest",
        folder_of(tracts=[{"tract_id": 1}], staff=[{"user_id": 1}]),
        tmp_path,
    )
    rights = [
        make_right(
            n, "2022-01-01", tract_id=n, owner_id=5, interest=1, comments='a,\n"b"'
        )
        for n in (1, 2)
    ]
    feed.deliver(*rights).run()
    feed.tables = Tables.from_folder(
        spark, folder_of(tracts=[{"tract_id": 2}], staff=[{"user_id": 1}])
    )
    feed.deliver(*rights).run()

    accepted, rejected = arrow_table("ownership_rights", rights).to_pylist()
    assert [row.asDict() for row in feed.live().accepted.read().collect()] == [accepted]
    assert [row.asDict() for row in feed.live().quarantine.read().collect()] == [
        {**rejected, "outcome": "no tract"}
    ]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, empty_dir, tmp_path
):
    feed = Feed(spark, "workflow_progress", empty_dir, tmp_path)
    feed.deliver({"workflow_id": 1, "gis_link": "P", "modified_at": "2022-01-01"}).run()
    assert (
        "RocksDB" in (tmp_path / "workflow_progress/checkpoint/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_source_stream_validates_files_against_declared_schema(spark, tmp_path):
    spark.range(1).toDF(SCHEMAS["title_orders"][0].name).write.parquet(
        f"{tmp_path}/title_orders.parquet"
    )
    with pytest.raises(SchemaError, match="gis_link is missing"):
        read_source_stream(spark, str(tmp_path), "title_orders")
