"""Score purchase exports as they arrive, and update earlier scores when account or device history changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct

from riskloom.models import presets
from riskloom.models.trees import load_tree_model
from riskloom.operators.features import with_time_features
from riskloom.operators.geolocation import (
    build_country_lookup,
    with_country,
    with_ip_integer,
)
from riskloom.operators.updates import (
    ACTIVITY_FEATURES,
    ACTIVITY_KEYS,
    recompute_activity_features,
)
from riskloom.plans.combine import union_all
from riskloom.plans.scratch import Store
from riskloom.settings import ROW_ID
from riskloom.sources import purchase_lines
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.layouts import IP_RANGES, PURCHASES, SHOP_FEATURES, Layout
from riskloom.sources.tables import conform_to_layout, read_table
from riskloom.streaming.ingestion import for_each_batch_of_lines, write_batch
from riskloom.streaming.runtime import TriggerConfig, RunningStream, start

PURCHASE_SCORES = Layout(
    "purchase_scores",
    {
        **SHOP_FEATURES.types,
        **{key: PURCHASES.types[key] for key in ACTIVITY_KEYS},
        "score": "double",
        "predicted": "int",
    },
)


def purchase_scores(
    spark: SparkSession,
    source: str,
    purchases: str,
    ranges: str,
    models: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningStream:
    """Maintain features and a score for every ingested line, writing malformed lines to ``quarantine``.

    Counts and velocity cover all lines so far plus the historical ``purchases``, which sort first on timestamp ties.
    Each micro-batch recomputes only the accounts and devices it contains, from their rows rather than from running
    totals, so results are independent of arrival order and replays are idempotent. Lines without an account
    are excluded from velocity counts.
    """
    model = load_tree_model(spark, models, presets.SHOP)
    country_lookup = build_country_lookup(read_table(spark, ranges, IP_RANGES))
    history_row_id = lit(-(2**63)) + pmod(ROW_ID, lit(2**60))
    history = read_table(spark, purchases, PURCHASES).select(
        history_row_id.alias(ROW_ID), *ACTIVITY_KEYS
    )
    scores = KeyedTable(
        spark, f"{output}/{PURCHASE_SCORES.name}", [ROW_ID], PURCHASE_SCORES.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int, materialize: Store) -> None:
        write_batch(
            purchase_lines.rejected_lines(batch_df), f"{output}/quarantine", batch_id
        )
        time_features_df = with_time_features(purchase_lines.loaded_purchases(batch_df))
        new_purchases = materialize(
            conform_to_layout(
                with_country(with_ip_integer(time_features_df), country_lookup),
                PURCHASE_SCORES,
            )
        )
        streamed_purchases = (
            scores.read(before=batch_id)
            .unionByName(new_purchases)
            .withColumn("before", struct(*ACTIVITY_FEATURES))
        )
        recomputed_df = recompute_activity_features(
            union_all([streamed_purchases, history]),
            new_purchases,
            new_purchases,
            materialize,
            col("user_id").isNotNull(),
        )
        needs_scoring = col("score").isNull() | (
            col("before") != struct(*ACTIVITY_FEATURES)
        )
        changed_df = recomputed_df.filter(col("before").isNotNull() & needs_scoring)
        scores.upsert(
            model.decide(changed_df).select(*PURCHASE_SCORES.columns), batch_id
        )

    writer = for_each_batch_of_lines(spark, source, pace, process_batch)
    return RunningStream(start(writer, output, PURCHASE_SCORES.name, pace), scores.read)
