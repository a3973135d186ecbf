"""Compute incremental changes to stored tables from re-ingested purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode_outer,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from riskloom.operators.features import (
    DEVICE_FEATURES,
    USER_FEATURES,
    with_activity_features,
)
from riskloom.plans.concurrency import map_concurrently
from riskloom.plans.scratch import Store
from riskloom.plans.skew import lookup_join
from riskloom.settings import ROW_ID

VERSION = ("pulled_at", "update_id")

# The only purchase columns that affect frequency and velocity features.
ACTIVITY_KEYS = ("user_id", "device_id", "purchase_time")
ACTIVITY_FEATURES = (*USER_FEATURES, *DEVICE_FEATURES)


def get_latest_updates(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each purchase's latest update, unless the stored table already has that version or a later one.

    Versions are ordered by ``pulled_at``, then ``update_id``; both are null for rows that were never updated.
    """
    version_window = Window.partitionBy(ROW_ID).orderBy(*map(desc, VERSION))
    latest_df = updates_df.withColumn("_age", row_number().over(version_window)).filter(
        "_age = 1"
    )
    stored_versions_df = stored_df.filter(col("pulled_at").isNotNull()).select(
        ROW_ID, struct(*VERSION).alias("_held")
    )
    is_newer = col("_held").isNull() | (struct(*VERSION) > col("_held"))
    return (
        latest_df.join(stored_versions_df, ROW_ID, "left")
        .filter(is_newer)
        .select(*stored_df.columns)
    )


def recompute_activity_features(
    df: DataFrame,
    users_df: DataFrame,
    devices_df: DataFrame,
    store: Store,
    in_velocity: Column | bool = True,
) -> DataFrame:
    """Return the rows for the given accounts and devices, recomputing activity features for those keys only.

    Keys come from ``users_df.user_id`` and ``devices_df.device_id``. Rows whose row id is in ``users_df`` are
    always returned. As long as the keys can be broadcast, unaffected rows are scanned once and never shuffled.
    """
    key_sources = {ROW_ID: users_df, "user_id": users_df, "device_id": devices_df}
    affected_keys = map_concurrently(
        df.sparkSession,
        lambda key: store(
            key_sources[key].select(key, lit(True).alias(f"_{key}")).distinct()
        ),
        key_sources,
    )
    for key, lookup_df in affected_keys.items():
        df = lookup_join(df, lookup_df, [key], ROW_ID, "left")
    flag_columns = [f"_{key}" for key in affected_keys]
    affected_df = df.dropna("all", subset=flag_columns).withColumn(
        "_held", struct(*ACTIVITY_FEATURES)
    )
    recomputed_df = with_activity_features(
        store(affected_df.drop(*ACTIVITY_FEATURES)), in_velocity=in_velocity
    )
    feature_exprs = {
        name: when(col(f"_{key}") | col(key).isNull(), col(name)).otherwise(
            col("_held")[name]
        )
        for key, feature_names in (
            ("user_id", USER_FEATURES),
            ("device_id", DEVICE_FEATURES),
        )
        for name in feature_names
    }
    return recomputed_df.withColumns(feature_exprs).drop("_held", *flag_columns)


def activity_changes(
    stored_df: DataFrame, updates_df: DataFrame, store: Store
) -> DataFrame:
    """Return the rows to upsert into the activity feature table to reflect the purchases in ``updates_df``.

    ``stored_df`` holds each purchase's features and the keys they were computed from. Only accounts and
    devices affected by a new purchase or a key change are recomputed. ``change_kind`` is ``inserted``,
    ``updated``, or null for a purchase whose keys changed but whose features did not.
    """
    updates_df = updates_df.select(ROW_ID, *ACTIVITY_KEYS)
    snapshot_df = stored_df.withColumn(
        "before", struct(*ACTIVITY_KEYS, *ACTIVITY_FEATURES)
    )
    previous_df = lookup_join(
        snapshot_df.select(ROW_ID, "before"),
        updates_df.select(ROW_ID),
        [ROW_ID],
        ROW_ID,
    )
    is_new = col("before").isNull()
    key_changes_df = store(
        updates_df.join(previous_df, ROW_ID, "left").filter(
            is_new | _any_column_changed(ACTIVITY_KEYS)
        )
    )

    def get_affected_keys(key: str, is_affected: Column) -> DataFrame:
        return key_changes_df.select(
            ROW_ID,
            explode_outer(when(is_affected, array(key, f"before.{key}"))).alias(key),
        )

    unchanged_df = lookup_join(
        snapshot_df, key_changes_df.select(ROW_ID), [ROW_ID], ROW_ID, "left_anti"
    )
    merged_df = unchanged_df.unionByName(
        key_changes_df.select("*", *(f"before.{name}" for name in ACTIVITY_FEATURES))
    )
    users_df = get_affected_keys("user_id", is_new | _any_column_changed(["user_id"]))
    devices_df = get_affected_keys("device_id", lit(True))
    change_kind = when(is_new, "inserted").when(
        _any_column_changed(ACTIVITY_FEATURES), "updated"
    )
    return (
        recompute_activity_features(merged_df, users_df, devices_df, store)
        .filter(change_kind.isNotNull() | _any_column_changed(ACTIVITY_KEYS))
        .select(
            ROW_ID, *ACTIVITY_KEYS, *ACTIVITY_FEATURES, change_kind.alias("change_kind")
        )
    )


def _any_column_changed(columns: Sequence[str]) -> Column:
    return expr(
        " OR ".join(f"{name} IS DISTINCT FROM before.{name}" for name in columns)
    )
