from datetime import datetime
from pathlib import Path

import pytest

from riskloom.jobs import ingestion
from riskloom.plans.sizing import create_local_df
from riskloom.sources import tables
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.layouts import CARD_PAYMENTS, IP_RANGES, PURCHASES
from tests.support import (
    assert_same_rows,
    at,
    column,
    read_report,
    collect_sorted_rows,
    table,
)

HEADER = "user_id,signup_time,purchase_time,purchase_value,device_id,source,browser,sex,age,ip_address,class"
VALID_LINE = (
    "7,2024-03-01 00:00:00,2024-03-02 10:00:00,34,DEVICE,Search,Nuvik,F,39,1.2.3.4,1"
)


def test_missing_input_error_includes_table_and_path(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="purchases: nothing found at .*absent.csv"
    ):
        tables.read_table(spark, f"{tmp_path}/absent.csv", PURCHASES)


def test_missing_columns_error_includes_column_names(spark, tmp_path):
    (tmp_path / "ranges.csv").write_text("lower_bound_ip_address,country\n1.0,A\n")
    with pytest.raises(tables.MissingColumnsError, match="upper_bound_ip_address"):
        tables.read_table(spark, f"{tmp_path}/ranges.csv", IP_RANGES)


def test_csv_columns_are_cast_and_renamed(spark, tmp_path):
    # The second record is synthetic and deliberately malformed.
    malformed_line = "8,never,2024-02-30 00:00:00,NaN,,Search,Nuvik,M,31.0,hidden,?"
    (tmp_path / "export.csv").write_text(f"{HEADER}\n{VALID_LINE}\n{malformed_line}\n")
    assert collect_sorted_rows(tables.read_table(spark, str(tmp_path), PURCHASES)) == [
        (
            0,
            7,
            at(0),
            datetime(2024, 3, 2, 10),
            34.0,
            "DEVICE",
            "Search",
            "Nuvik",
            "F",
            39,
            16_909_060.0,
            None,
            1,
        ),
        (1, 8, None, None, None, None, "Search", "Nuvik", "M", 31, None, None, None),
    ]


def test_card_exports_may_use_capitalised_quoted_headers(spark, tmp_path):
    header = ",".join(
        f'"{name}"'
        for name in ["Time", *(f"V{i}" for i in range(1, 29)), "Amount", "Class"]
    )
    (tmp_path / "cards.csv").write_text(
        f'{header}\n{",".join(map(str, range(30)))},"1"\n'
    )
    assert collect_sorted_rows(
        tables.read_table(spark, f"{tmp_path}/cards.csv", CARD_PAYMENTS)
    ) == [(0, *range(30), 1)]


def test_row_ids_follow_file_order_across_input_splits(spark, tmp_path):
    for name, lines in {"a.txt": range(300), "b.txt": range(300, 2_000)}.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    indexed_df = tables.add_row_ids_in_file_order(
        small_split_session.read.text(str(tmp_path)), "row_id"
    )
    assert collect_sorted_rows(indexed_df) == [
        (line, str(line)) for line in range(2_000)
    ]


def test_csv_round_trip_preserves_edge_case_strings_and_fractional_seconds(
    spark, output
):
    edge_cases = {
        "device_id": ' padded, "quoted" ',
        "channel": "",
        "browser": "雲帆",
        "purchase_time": at(1e-6),
    }
    purchases = table(
        spark,
        PURCHASES,
        {"user_id": 1, "ip_address": 3.5e9, **edge_cases},
        {"user_id": 2},
    )
    tables.write_csv(purchases, output, "purchases")
    assert_same_rows(
        tables.read_table(spark, f"{output}/purchases.csv", PURCHASES), purchases
    )


def test_write_table_does_not_overwrite_unmanaged_files(spark, tmp_path):
    existing_file = tmp_path / "purchases.parquet"
    existing_file.write_text("somebody else's")
    with pytest.raises(FileExistsError):
        tables.write_table(spark.range(1), str(tmp_path), "purchases")
    assert existing_file.exists()


def test_ingestion_reconciles_line_counts_and_is_idempotent(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic input with truncated, concatenated and incorrectly typed records.
    lines = [
        HEADER,
        VALID_LINE,
        "",
        VALID_LINE[:30],
        VALID_LINE * 2,
        VALID_LINE.replace(",34,", ",$34,"),
        VALID_LINE,
    ]
    (landing_dir / "day1.csv").write_text("\n".join(lines) + "\n")
    for _ in range(2):
        purchases = ingestion.ingest_purchases(spark, str(landing_dir), output)

    assert collect_sorted_rows(purchases.select("row_id", "purchase_value")) == [
        (1, 34.0),
        (5, None),
        (6, 34.0),
    ]
    quarantine = spark.read.parquet(f"{output}/quarantine.parquet")
    assert collect_sorted_rows(quarantine.select("line_id", "n_fields")) == [
        (3, 3),
        (4, 21),
    ]
    assert collect_sorted_rows(
        read_report(spark, output, "load_report").select(
            "skipped", "rejected", "loaded"
        )
    ) == [(2, 2, 3)]
    assert (
        column(tables.read_table_from_dir(spark, output, PURCHASES), "ip_address")
        == [16_909_060.0] * 3
    )


def test_ip_range_ingestion_accepts_quoted_names_and_float_bounds(
    spark, tmp_path, output
):
    lines = [
        ",".join(IP_RANGES.columns),
        '0.0,100.9,"Zariquay, Union of"',
        "1.0e1,5.0,Ølulund",
    ]
    (tmp_path / "ranges.csv").write_text("\n".join(lines), encoding="utf-8")
    assert collect_sorted_rows(
        ingestion.ingest_ip_ranges(spark, f"{tmp_path}/ranges.csv", output)
    ) == [
        (0, 100, "Zariquay, Union of", 1, "overlaps"),
        (10, 5, "Ølulund", 1, "inverted"),
    ]


def test_upsert_handles_compaction_replays_and_uncommitted_batches(spark, output):
    schema = "key string, value int"
    keyed_table = KeyedTable(spark, output, ["key"], schema, merge_every=3)
    expected = {}
    assert not keyed_table.exists() and keyed_table.read().count() == 0
    batches = [
        {"a": 1, None: 1, "z": 1},
        {"a": 2, "b": 2},
        {None: 3, "b": 3},
        {"c": 4},
        {"a": None},
    ]
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            keyed_table.upsert(
                create_local_df(spark, changes.items(), schema), batch_id
            )
        expected.update(changes)
        assert (
            keyed_table.read().count() == len(expected)
            and dict(keyed_table.read().collect()) == expected
        )

    keyed_table.upsert(create_local_df(spark, [("a", 99)], schema))
    Path(output, "batch-5.parquet", "_SUCCESS").unlink()
    assert dict(keyed_table.read().collect()) == expected
    keyed_table.upsert(create_local_df(spark, [("b", 6)], schema))
    assert dict(keyed_table.read().collect()) == expected | {"b": 6}


def test_compaction_does_not_rewrite_older_larger_segments(spark, output):
    schema = "key int, value int"
    keyed_table = KeyedTable(spark, output, ["key"], schema, merge_every=2)
    for batch_id in range(7):
        keyed_table.upsert(
            create_local_df(spark, [(-1, batch_id), (batch_id, batch_id)], schema)
        )

    scanned_segments = {
        Path(path).parent.stem for path in keyed_table.read().inputFiles()
    }
    assert scanned_segments == {"batches-0-3", "batches-4-5", "batch-6"}
    assert dict(keyed_table.read().collect()) == {-1: 6} | {
        batch_id: batch_id for batch_id in range(7)
    }
    assert dict(keyed_table.read(after=0, before=5).collect()) == {
        -1: 4,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }
