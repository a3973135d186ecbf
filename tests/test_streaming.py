"""Streaming tests that process shuffled rows in micro-batches, then stop, replay a batch, and resume."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.queries import streams_sql
from riskloom.sources.layouts import IP_RANGES, PURCHASES
from riskloom.streaming import cards, ingestion, purchases, scoring
from riskloom.streaming.runtime import TriggerConfig
from tests.support import (
    assert_same_rows,
    at,
    make_edge_case_purchases,
    collect_sorted_rows,
    run_sql,
    table,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(output, "checkpoints").glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_stream_with_restart(start_stream, rows, tmp_path):
    landing_dir = tmp_path / "landing"
    output = str(tmp_path / "output")
    landing_dir.mkdir()
    first_batch, *later_batches = np.array_split(
        np.random.default_rng(10).permutation(rows.num_rows), 3
    )
    pq.write_table(rows.take(first_batch), landing_dir / "first.parquet")
    start_stream(str(landing_dir), output).finish()
    delete_last_commit(output)
    for i, batch in enumerate(later_batches):
        pq.write_table(rows.take(batch), landing_dir / f"later{i}.parquet")
    return start_stream(str(landing_dir), output).finish()


@pytest.fixture
def odd_tables(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    tables_dir.mkdir()
    pq.write_table(
        table(spark, PURCHASES, *make_edge_case_purchases(200)).toArrow(),
        tables_dir / "purchases.parquet",
    )
    ip_ranges = [
        dict(zip(IP_RANGES.columns, row))
        for row in [(0.0, 100.0, "A"), (10.0, 20.0, "B")]
    ]
    pq.write_table(
        table(spark, IP_RANGES, *ip_ranges).toArrow(), tables_dir / "ip_ranges.parquet"
    )
    return str(tables_dir)


@pytest.mark.parametrize(
    "job, needs, statement",
    [
        (purchases.rule_alerts, [], streams_sql.STREAM_RULE_ALERTS),
        (purchases.device_profiles, [], streams_sql.STREAM_DEVICE_PROFILES),
        (
            purchases.country_fraud_rates,
            ["ip_ranges.parquet"],
            streams_sql.STREAM_COUNTRY_FRAUD_RATES,
        ),
    ],
    ids=["rule alerts", "device profiles", "country rates"],
)
def test_purchase_streams_match_batch_results(
    spark, odd_tables, tmp_path, job, needs, statement
):
    def start_stream(source, output):
        return job(
            spark,
            source,
            *(f"{odd_tables}/{name}" for name in needs),
            output,
            ONE_FILE_PER_TRIGGER,
        )

    result_df = run_stream_with_restart(
        start_stream, pq.read_table(f"{odd_tables}/purchases.parquet"), tmp_path
    )
    assert_same_rows(result_df, run_sql(statement, odd_tables))


def test_deduplicates_payments_across_batches(spark, data_dir, tmp_path):
    def start_stream(source, output):
        return cards.distinct_payments(spark, source, output, ONE_FILE_PER_TRIGGER)

    result_df = run_stream_with_restart(
        start_stream, pq.read_table(f"{data_dir}/card_payments.parquet"), tmp_path
    )
    expected = run_sql(streams_sql.STREAM_DEDUP_CARDS, data_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_card_alerts_are_emitted_exactly_once(spark, data_dir, tmp_path):
    def start_stream(source, output):
        return cards.model_alerts(spark, source, data_dir, output, ONE_FILE_PER_TRIGGER)

    result_df = run_stream_with_restart(
        start_stream, pq.read_table(f"{data_dir}/card_payments.parquet"), tmp_path
    )
    assert_same_rows(result_df, run_sql(streams_sql.STREAM_CARD_ALERTS, data_dir))


def test_card_alerts_join_to_payments_when_export_has_no_ids(
    spark, data_dir, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    export_pdf = (
        pq.read_table(f"{data_dir}/card_payments.parquet")
        .drop_columns("row_id")
        .to_pandas()
    )
    export_pdf.rename(columns={"elapsed_seconds": "Time", "is_fraud": "Class"}).to_csv(
        landing_dir / "cards.csv", index=False
    )
    distinct_df = cards.distinct_payments(spark, str(landing_dir), output).finish()
    alerts_df = cards.model_alerts(spark, str(landing_dir), data_dir, output).finish()

    expected = run_sql(streams_sql.STREAM_DEDUP_CARDS, data_dir).drop_columns("row_id")
    assert_same_rows(distinct_df.select(expected.column_names), expected)
    joined_df = (
        alerts_df.drop("amount")
        .join(distinct_df, "row_id")
        .select("amount", "main_reason")
    )
    assert_same_rows(
        joined_df,
        run_sql(streams_sql.STREAM_CARD_ALERTS, data_dir).select(joined_df.columns),
    )


def test_file_split_across_batches_has_one_report_row(spark, data_dir, tmp_path):
    def start_stream(source, output):
        return ingestion.ingest_purchases(spark, source, output, ONE_FILE_PER_TRIGGER)

    report_df = run_stream_with_restart(
        start_stream, pq.read_table(f"{data_dir}/purchase_lines.parquet"), tmp_path
    )
    assert_same_rows(report_df, run_sql(streams_sql.STREAM_PURCHASE_FILES, data_dir))


def test_csv_files_are_ingested_incrementally(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert (
        ingestion.ingest_purchases(spark, str(landing_dir), output).finish().count()
        == 0
    )

    # Synthetic CSV: a header, a row with missing timestamps, and a truncated row.
    (landing_dir / "a.csv").write_text(
        "user_id,rest\n7,,,1.5,D,Search,Nuvik,F,30,1.2.3.4,0\n7,2024\n"
    )
    ingestion.ingest_purchases(spark, str(landing_dir), output).finish()
    delete_last_commit(output)
    shutil.copy(landing_dir / "a.csv", landing_dir / "b.csv")
    report_df = ingestion.ingest_purchases(spark, str(landing_dir), output).finish()

    assert collect_sorted_rows(report_df) == [
        (name, 1, 1, 1, 1, None) for name in ("a.csv", "b.csv")
    ]
    stored_df = spark.read.parquet(f"{output}/purchases")
    assert stored_df.count() == stored_df.select("row_id").distinct().count() == 2
    assert spark.read.parquet(f"{output}/quarantine").count() == 2


def test_scores_are_updated_as_new_lines_arrive(spark, data_dir, tmp_path):
    def start_stream(source, output):
        static_paths = (
            f"{data_dir}/purchases.parquet",
            f"{data_dir}/ip_ranges.parquet",
            data_dir,
        )
        return scoring.purchase_scores(
            spark, source, *static_paths, output, ONE_FILE_PER_TRIGGER
        )

    scores_df = run_stream_with_restart(
        start_stream, pq.read_table(f"{data_dir}/purchase_lines.parquet"), tmp_path
    )
    expected = run_sql(streams_sql.STREAM_PURCHASE_SCORES, data_dir)
    assert_same_rows(scores_df.select(expected.column_names), expected)
    n_rejected = sum(
        run_sql(streams_sql.STREAM_PURCHASE_FILES, data_dir)["rejected"].to_pylist()
    )
    assert spark.read.parquet(f"{tmp_path}/output/quarantine").count() == n_rejected


@pytest.mark.parametrize(
    "job",
    [purchases.country_fraud_rates, purchases.device_profiles, purchases.rule_alerts],
)
def test_streams_parse_csv_exports_like_batch_jobs(
    spark, odd_tables, tmp_path, output, job
):
    # Synthetic export with no row IDs or referrers, alternate headers, a dotted-quad IP, and float labels (1.0).
    header = "User_ID,signup_time,purchase_time,purchase_value,device_id,source,browser,sex,age,ip_address,class"
    lines = [
        f"{n},2024-01-01 00:00:00,2024-03-01 0{n}:00:00,5,D,Ads,Nuvik,F,31.0,0.0.0.15,1.0"
        for n in (1, 2)
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    ip_range_args = [f"{odd_tables}/ip_ranges.parquet"] * (
        job is purchases.country_fraud_rates
    )

    stream = job(
        spark,
        str(landing_dir),
        *ip_range_args,
        output,
        TriggerConfig(interval="1 second", columns=header.split(",")),
    )
    (landing_dir / ".arriving").write_text("\n".join([header, *lines]))
    (landing_dir / ".arriving").rename(landing_dir / "export.csv")
    stream.query.processAllAvailable()
    stream.query.stop()

    expected = {
        purchases.country_fraud_rates: (at(0).date(), "B", 2, 2, 2, 1.0),
        purchases.device_profiles: ("D", 2, 2, 2, at(1), at(2)),
        purchases.rule_alerts: (2, "D", at(2), False, 2),
    }
    assert collect_sorted_rows(stream.result()) == [expected[job]]


def test_alert_batch_reads_only_affected_day_partitions(spark, tmp_path, output):
    def process_purchase(row_id, hour):
        purchase = {
            "row_id": row_id,
            "user_id": 1,
            "device_id": "D",
            "purchase_time": at(hour),
        }
        table(spark, PURCHASES, purchase).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        return purchases.rule_alerts(spark, f"{tmp_path}/landing", output).finish()

    process_purchase(1, 0)
    process_purchase(2, 230)
    # Corrupt the first day's partition so that any attempt to read it fails.
    (first_day_file,) = Path(output).glob("device_history/day=2024-03-01/*/*.parquet")
    first_day_file.write_text("ruined")
    assert collect_sorted_rows(
        process_purchase(3, 245).select("row_id", "device_velocity_24h")
    ) == [(3, 2)]
