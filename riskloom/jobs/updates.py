"""Apply re-extracted purchases to the stored tables. Both jobs are safe to rerun at any point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators.features import with_activity_features
from riskloom.operators.updates import (
    ACTIVITY_FEATURES,
    ACTIVITY_KEYS,
    VERSION,
    activity_changes,
    get_latest_updates,
)
from riskloom.plans.concurrency import run_concurrently
from riskloom.plans.scratch import short_lived_tables
from riskloom.settings import ROW_ID
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.layouts import PURCHASE_UPDATES, PURCHASES
from riskloom.sources.tables import read_table


def purchase_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of current purchases, with version columns identifying the source extract and update."""
    version_ddl = ", ".join(
        f"{name} {PURCHASE_UPDATES.types[name]}" for name in VERSION
    )
    return KeyedTable(
        spark,
        f"{output}/current_purchases",
        [ROW_ID],
        f"{PURCHASES.schema}, {version_ddl}",
    )


def activity_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of per-purchase frequency and velocity features, with the keys used to compute them."""
    key_fields = [
        f"{name} {PURCHASES.types[name]}" for name in (ROW_ID, *ACTIVITY_KEYS)
    ]
    feature_fields = [f"{name} bigint" for name in ACTIVITY_FEATURES]
    return KeyedTable(
        spark,
        f"{output}/activity_features",
        [ROW_ID],
        ", ".join(key_fields + feature_fields),
    )


def merge_updates(
    spark: SparkSession, purchases: str, updates: str, output: str
) -> DataFrame:
    """Upsert ``updates`` into the purchase table, initializing it from ``purchases`` on the first run.

    The latest version of a purchase replaces the entire row. Stale versions are ignored, so the merge is
    idempotent and does not depend on how updates are ordered or batched.
    """
    table = purchase_table(spark, output)
    updates_df = read_table(spark, updates, PURCHASE_UPDATES)
    if not table.exists():
        null_version_columns = {
            name: lit(None).cast(PURCHASE_UPDATES.types[name]) for name in VERSION
        }
        table.upsert(
            read_table(spark, purchases, PURCHASES).withColumns(null_version_columns)
        )
    table.upsert(get_latest_updates(table.read(), updates_df))
    return table.read().drop("update_id")


def refresh_activity_features(
    spark: SparkSession, purchases: str, updates: str, output: str
) -> DataFrame:
    """Merge ``updates``, incrementally refresh the stored features, and return the rows whose features changed.

    Each feature batch takes the number of the last purchase batch it covers. A refresh therefore processes only
    purchases merged after that batch, whether by this run, an interrupted run, or ``merge-updates``.
    """
    target = activity_table(spark, output)
    source = purchase_table(spark, output)

    def store_initial_features() -> None:
        if not target.exists():
            target.upsert(
                with_activity_features(
                    read_table(spark, purchases, PURCHASES).select(
                        ROW_ID, *ACTIVITY_KEYS
                    )
                )
            )

    run_concurrently(
        spark,
        lambda: merge_updates(spark, purchases, updates, output),
        store_initial_features,
    )
    with short_lived_tables(spark) as store:
        changed_purchases = source.read(after=target.last_batch())
        feature_changes = target.upsert(
            activity_changes(target.read(), changed_purchases, store),
            source.last_batch(),
        )
    return feature_changes.filter(col("change_kind").isNotNull()).select(
        ROW_ID, "change_kind", *ACTIVITY_FEATURES
    )
