import threading
import time
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.plans import scratch, sizing
from riskloom.plans.combine import join_groups, union_tagged
from riskloom.plans.concurrency import run_concurrently
from riskloom.plans.sizing import create_local_df
from riskloom.plans.skew import SLICE, Slices, running_totals, skew_join
from riskloom.settings import CONCURRENT_JOBS
from riskloom.sources import files
from tests.support import column, physical_plan, collect_sorted_rows

KEYS = st.sampled_from(["hot", "hot", "hot", None, None, "", "rare"])


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    entries=st.lists(
        st.tuples(KEYS, st.none() | st.integers(0, 3), st.integers(-5, 5)),
        min_size=60,
        max_size=120,
    )
)
def test_sliced_aggregates_match_python_reference(spark, tight_limits, entries):
    rows = [(row_id, *entry) for row_id, entry in enumerate(entries)]
    df = create_local_df(spark, rows, "row_id int, key string, turn int, amount int")
    slices = Slices(df, ["key"], ["turn", "row_id"])
    totals_df = slices.running_totals(
        slices.assign(df), {"so_far": col("amount")}, {"in_all": col("amount")}
    )
    totals_df = slices.group_totals(
        totals_df, {"least": F.min("amount")}, {"turns": "turn"}
    )

    expected = []
    for row in rows:
        group = [other for other in rows if other[1] == row[1]]
        group.sort(key=lambda other: (other[2] is not None, other[2]))
        amounts = [other[3] for other in group]
        distinct_turns = {other[2] for other in group} - {None}
        expected.append(
            (
                row[0],
                sum(amounts[: group.index(row) + 1]),
                sum(amounts),
                min(amounts),
                len(distinct_turns),
            )
        )
    assert (
        collect_sorted_rows(
            totals_df.select("row_id", "so_far", "in_all", "least", "turns")
        )
        == expected
    )


def test_hot_key_is_split_despite_tied_sort_values(spark, tight_limits):
    df = spark.range(3_000).selectExpr(
        "id AS row_id", "IF(id % 3 = 0, -1, id) AS key", "0 AS turn"
    )
    slices = Slices(df, ["key"], ["turn", "row_id"])
    assert (
        slices.assign(df).groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        <= 24
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_regular_join(spark, tight_limits, how):
    df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id AS row_id"
    )
    lookup_df = spark.range(100).selectExpr("nullif(id, 0) AS key", "-id AS value")
    assert collect_sorted_rows(
        skew_join(df, lookup_df, ["key"], "row_id", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_running_totals_work_without_partition_keys(spark, any_limits):
    ranked_df = running_totals(spark.range(100), [], [-col("id")], {"place": lit(1)})
    assert column(ranked_df, "place", "id") == list(range(100, 0, -1))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_table_cleanup_deletes_only_its_own_files(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_tables(spark) as materialize:
        temp_file = materialize(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, temp_file)
    assert not files.exists(spark, temp_file) and retained_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(sizing.collect_bounded(spark.range(5), "numbers", max_rows=5)) == 5
    with pytest.raises(ValueError, match="more than 5 numbers"):
        sizing.collect_bounded(spark.range(6), "numbers", max_rows=5)


def test_summary_is_local_relation_only_when_small(spark):
    assert "LocalTableScan" in physical_plan(sizing.materialize_summary(spark.range(5)))
    large_df = sizing.materialize_summary(spark.range(sizing.SUMMARY_ROWS + 7))
    assert large_df.inputFiles() and large_df.count() == sizing.SUMMARY_ROWS + 7


def test_summary_is_broadcast_only_when_small(spark, tight_limits):
    for n_rows, is_broadcast in ((5, True), (5_000, False)):
        joined_df = spark.range(9).join(
            sizing.broadcast_if_small(spark.range(n_rows)), "id"
        )
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


def test_join_groups_is_null_safe(spark):
    left = create_local_df(spark, [(None, 1), ("a", 2)], "key string, x int")
    right = create_local_df(spark, [(None, 3)], "key string, y int")
    assert collect_sorted_rows(join_groups(left, right, ["key"], "left")) == [
        (None, 1, 3),
        ("a", 2, None),
    ]


def test_tagged_union_fills_missing_columns_with_null(spark):
    tables = {
        "linear": create_local_df(spark, [(0.1,)], "c double"),
        "trees": create_local_df(spark, [(3,)], "depth int"),
    }
    assert collect_sorted_rows(union_tagged(tables, "model")) == [
        ("linear", 0.1, None),
        ("trees", None, 3),
    ]


def test_actions_run_concurrently_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_large_summary_is_computed_only_once(spark, tight_limits):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    assert (
        sizing.materialize_summary(
            spark.range(2_000).mapInArrow(count_rows, "id bigint")
        ).count()
        == rows_processed.value
        == 2_000
    )


def test_nested_calls_share_concurrency_limit(spark):
    active_threads, thread_counts = set(), []

    def record_concurrency():
        active_threads.add(threading.get_ident())
        thread_counts.append(len(active_threads))
        time.sleep(0.1)
        active_threads.remove(threading.get_ident())

    run_concurrently(
        spark, *[lambda: run_concurrently(spark, *[record_concurrency] * 12)] * 4
    )
    assert (
        len(thread_counts) == 48 and 1 < max(thread_counts) <= CONCURRENT_JOBS.default
    )


def test_successive_tables_retains_only_latest_table(spark):
    with scratch.successive_tables(spark) as materialize:
        first_df = materialize(spark.range(3))
        second_df = materialize(first_df.selectExpr("id + 1 AS id"))
        assert column(second_df, "id", "id") == [1, 2, 3] and not files.exists(
            spark, first_df.inputFiles()[0]
        )
    assert not files.exists(spark, second_df.inputFiles()[0])
