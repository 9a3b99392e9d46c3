"""Tests for streaming queries, using synthetic out-of-order data and mid-batch failures."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from cifrario.streaming import arrivals, fuel, jobs, news, quotes
from tests.builders import parse_date, make_download, reading, collect_sorted, table


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that writes `rows` as one file and runs the stream until it is idle."""
    source_dir = str(tmp_path / "arrivals")
    # Lower the threshold so that compaction is triggered partway through each test.
    monkeypatch.setattr(arrivals, "MAX_LOADS", 2)

    def ingest(table_name: str, start_stream, *rows) -> None:
        table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        arrivals.await_all(
            start_stream(
                arrivals.read_parquet_stream(
                    spark, source_dir, table_name, files_per_batch=1
                )
            )
        )

    return ingest


@pytest.fixture
def stop_after_write(monkeypatch):
    """Return a function that fails the micro-batch after the n-th subsequent write succeeds."""

    def inject_failure(n: int) -> None:
        original_add_batch = arrivals.add_batch
        write_counter = itertools.count(1)

        def add_batch_then_fail(*args) -> None:
            original_add_batch(*args)
            if next(write_counter) == n:
                raise InterruptedError

        monkeypatch.setattr(arrivals, "add_batch", add_batch_then_fail)

    return inject_failure


def test_daily_ranges_handle_late_and_duplicate_readings(feed, store, stop_after_write):
    def ingest(*rows):
        feed(
            "lecturas",
            lambda stream_df: quotes.start_daily_ranges_stream(stream_df, store),
            *rows
        )

    noon_reading = reading(2, "blue", "2024-01-01 12:00", "$ 1.000,50")
    ingest(noon_reading, noon_reading, reading(9, "blue", "2024-06-30 12:00", "5"))
    stop_after_write(1)
    with pytest.raises(StreamingQueryException):
        ingest(noon_reading, reading(3, "blue", "2024-01-01 08:00", "2000"))
    zero_price_reading = reading(4, "blue", "2024-01-01 23:00", "0")
    ingest(reading(1, "blue", "2024-01-01 12:00", "7"), zero_price_reading)
    assert collect_sorted(store.read(quotes.DAILY_RANGES)) == [
        (1, "blue", parse_date("2024-01-01"), 2000.0, 1000.5, 7.0, 2000.0, 3),
        (1, "blue", parse_date("2024-06-30"), 5.0, 5.0, 5.0, 5.0, 1),
    ]


def test_fuel_totals_count_late_rows_once_and_reject_invalid_rows(
    spark, feed, store, stop_after_write
):
    catalog_df = table(spark, "catalogo", [("Alto Río", "provincia", 18)])

    def start_stream(stream_df):
        return fuel.start_fuel_totals_stream(stream_df, catalog_df, store)

    def ingest(*overrides):
        base_row = {"anio": 2017, "mes": 1, "provincia": "Alto Río", "cantidad": 1.0}
        rows = [{**base_row, **override} for override in overrides]
        feed("ventas_combustible", start_stream, *rows)

    nan_quantity_row = {"fila": 2, "anio": 2024, "cantidad": float("nan")}
    ingest({"fila": 1}, nan_quantity_row, {"fila": 3, "mes": None})
    stop_after_write(1)
    with pytest.raises(StreamingQueryException):
        ingest(
            {"fila": 4, "producto": "S/D", "cantidad": -3.0},
            {"fila": 5, "provincia": "S/D"},
        )
    ingest()
    assert collect_sorted(store.read(fuel.MONTHLY_TOTALS)) == [
        (18, "S/D", parse_date("2017-01"), 2, -2.0),
        (18, "S/D", parse_date("2024-01"), 1, 0.0),
    ]
    assert collect_sorted(store.read(fuel.REJECTED_LINES), "fila") == [(3,), (5,)]


@pytest.mark.parametrize("writes", [1, 2])
def test_job_totals_use_latest_revision_per_key(feed, store, stop_after_write, writes):
    def ingest(*records):
        rows = [
            (
                row_id,
                parse_date("2024-01"),
                "total",
                parse_date("2023-01"),
                department,
                province,
                "47",
                job_count,
            )
            for row_id, department, province, job_count in records
        ]
        feed(
            "dp_empleo",
            lambda stream_df: jobs.start_job_totals_stream(stream_df, store),
            *rows
        )

    ingest(
        (5, 1, 18, 10),
        (6, 2, 18, 20),
        (7, 3, 22, 30),
        (8, None, 18, 1),
        (9, 4, None, 1),
    )
    stop_after_write(writes)
    with pytest.raises(StreamingQueryException):
        ingest((1, 1, 18, 999), (10, 2, 18, -99), (11, 3, 34, 30))
    ingest((12, 3, 18, 5), (13, 4, 18, None))
    assert collect_sorted(jobs.read_job_totals(store)) == [
        ("total", 18, parse_date("2023-01"), 4, 15, 2)
    ]


@pytest.mark.parametrize("writes", [1, 2])
def test_late_download_updates_change_status_of_next_download(
    feed, store, stop_after_write, writes
):
    def ingest(content_by_id: dict):
        rows = [
            make_download(download_id * 10**5, "parque", text)
            for download_id, text in content_by_id.items()
        ]
        feed(
            "descargas",
            lambda stream_df: news.start_news_stream(stream_df, store),
            *rows
        )

    def collect_changes() -> list[tuple]:
        changes = collect_sorted(news.read_news(store), "descarga_id", "anterior_id")
        return [
            (download_id // 10**5, previous_id and previous_id // 10**5)
            for download_id, previous_id in changes
        ]

    ingest({1: "a", 3: "a", 4: "", 7: "b"})
    assert collect_changes() == [(1, None), (7, 3)]
    stop_after_write(writes)
    with pytest.raises(StreamingQueryException):
        ingest({2: "A", 5: None, 6: "b"})
    ingest({8: "b"})
    assert collect_changes() == [(1, None), (2, 1), (3, 2), (6, 3)]

    in_order_df = table(store.spark, "descargas", [make_download(10**6, "parque", "c")])
    adjacent_df = news.find_adjacent_downloads(store, in_order_df)
    assert collect_sorted(adjacent_df, "descarga_id") == [(8 * 10**5,)]
    assert all(news.LATEST_DOWNLOADS.name in path for path in adjacent_df.inputFiles())
