from riskloom.jobs import updates
from riskloom.operators.features import with_activity_features
from riskloom.operators.updates import (
    ACTIVITY_FEATURES,
    ACTIVITY_KEYS,
    activity_changes,
)
from riskloom.plans.scratch import materialize
from riskloom.sources.layouts import PURCHASE_UPDATES, PURCHASES
from tests.support import (
    assert_same_rows,
    at,
    make_edge_case_purchases,
    collect_sorted_rows,
    table,
)


def write_input_table(spark, path, layout, rows):
    table(spark, layout, *rows).write.parquet(str(path))
    return str(path)


def test_upsert_keeps_latest_version(spark, tmp_path, output):
    purchases_path = write_input_table(
        spark,
        tmp_path / "base",
        PURCHASES,
        [{"user_id": 1, "age": 30}, {"user_id": 2, "age": 40}],
    )
    latest_update = {"update_id": 5, "row_id": 0, "pulled_at": at(9), "user_id": 1}
    new_row = {"update_id": 6, "row_id": 7, "pulled_at": at(9), "user_id": 3, "age": 50}
    lower_id_update = {**latest_update, "update_id": 4, "age": 31}
    stale_update = {**latest_update, "update_id": 8, "pulled_at": at(1), "age": 32}
    for i, update_rows in enumerate(
        [
            [latest_update, new_row, new_row],
            [lower_id_update, stale_update],
            [latest_update],
        ]
    ):
        updates_path = write_input_table(
            spark, tmp_path / f"pull{i}", PURCHASE_UPDATES, update_rows
        )
        merged_df = updates.merge_updates(spark, purchases_path, updates_path, output)
        assert collect_sorted_rows(merged_df.select("row_id", "age", "pulled_at")) == [
            (0, None, at(9)),
            (1, 40, None),
            (7, 50, at(9)),
        ]


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, tight_limits, tmp_path, output
):
    base_rows = make_edge_case_purchases(90)
    update_rows = [
        {**row, "pulled_at": at(200)}
        for row in make_edge_case_purchases(100, seed=1)[70:]
    ]
    source_paths = [
        write_input_table(spark, tmp_path / "base", PURCHASES, base_rows),
        write_input_table(spark, tmp_path / "pull", PURCHASE_UPDATES, update_rows),
    ]

    changes_df = updates.refresh_activity_features(spark, *source_paths, output)
    columns = ["row_id", *ACTIVITY_FEATURES]
    original_rows = set(
        collect_sorted_rows(
            with_activity_features(table(spark, PURCHASES, *base_rows)).select(*columns)
        )
    )
    recomputed_df = with_activity_features(
        updates.purchase_table(spark, output).read()
    ).select(*columns)
    assert (
        set(collect_sorted_rows(changes_df.select(*columns)))
        == set(collect_sorted_rows(recomputed_df)) - original_rows
    )
    assert collect_sorted_rows(
        changes_df.filter("change_kind = 'inserted'").select("row_id")
    ) == [(n,) for n in range(90, 100)]

    assert updates.refresh_activity_features(spark, *source_paths, output).count() == 0
    assert_same_rows(
        updates.activity_table(spark, output).read().select(*columns), recomputed_df
    )


def test_refresh_includes_previously_merged_updates(spark, tmp_path, output):
    purchases_path = write_input_table(
        spark, tmp_path / "base", PURCHASES, [{"user_id": 1}, {"user_id": 2}]
    )
    update_rows = [{"row_id": 5, "pulled_at": at(1), "user_id": 2}]
    empty_updates_path, updates_path = (
        write_input_table(spark, tmp_path / f"pull{len(rows)}", PURCHASE_UPDATES, rows)
        for rows in ([], update_rows)
    )
    updates.merge_updates(spark, purchases_path, updates_path, output)
    changes_df = updates.refresh_activity_features(
        spark, purchases_path, empty_updates_path, output
    )
    assert collect_sorted_rows(changes_df.select(changes_df.columns[:3])) == [
        (1, "updated", 2),
        (5, "inserted", 2),
    ]


def test_small_update_materializes_only_affected_rows(spark):
    rows = [
        {"user_id": n // 2, "device_id": f"D{n // 4}", "purchase_time": at(n)}
        for n in range(2_000)
    ]
    features_df = materialize(
        with_activity_features(
            table(spark, PURCHASES, *rows).select("row_id", *ACTIVITY_KEYS)
        )
    )
    materialized_dfs = []

    def materialize_and_track(df):
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    changes_df = activity_changes(
        features_df,
        table(spark, PURCHASES, {**rows[0], "device_id": "D1"}),
        materialize_and_track,
    )
    assert sorted(row.row_id for row in changes_df.collect()) == list(range(8))
    assert max(df.count() for df in materialized_dfs) == 8
