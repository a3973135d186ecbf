"""Time, frequency and velocity features for purchases.

Rows per user or device are not capped: :mod:`riskloom.plans.skew` splits hot keys across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    struct,
    weekday,
    when,
)

from riskloom.functions.times import hours_between, add_hours
from riskloom.operators.cleaning import clean_purchases
from riskloom.operators.geolocation import (
    build_country_lookup,
    with_country,
    with_ip_integer,
)
from riskloom.plans.concurrency import run_concurrently
from riskloom.plans.scratch import materialize
from riskloom.plans.skew import (
    SLICE,
    Slices,
    fits_one_task,
    group_totals,
    running_totals,
)
from riskloom.settings import ROW_ID

USER_FEATURES = ("user_transaction_count",)
DEVICE_FEATURES = (
    "device_transaction_count",
    "device_user_count",
    "device_velocity_24h",
)

_PURCHASE_ORDER = ("purchase_time", ROW_ID)
# At equal timestamps, window exit events sort before entry events.
_EVENT_ORDER = ("_moment", "_enters", ROW_ID)
_TEMP_COLUMNS = ("_moment", "_enters", "_step", "_is_cut", SLICE)


def _nullify_if_missing(
    df: DataFrame, required_cols: list[str], *feature_cols: str
) -> DataFrame:
    """Set ``feature_cols`` to null on rows where any of ``required_cols`` is null."""
    has_required = expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
    return df.withColumns(
        {name: when(has_required, col(name)) for name in feature_cols}
    )


def with_time_features(df: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, ``day_of_week`` (Monday is 0) and ``time_since_signup`` in fractional hours."""
    return df.withColumns(
        {
            "hour_of_day": hour("purchase_time"),
            "day_of_week": weekday("purchase_time"),
            "time_since_signup": hours_between(
                col("signup_time"), col("purchase_time")
            ),
        }
    )


def _count_per_user(df: DataFrame, user_slices: Slices) -> DataFrame:
    counts_df = user_slices.group_totals(
        user_slices.assign(df), {"user_transaction_count": count("*")}
    )
    return _nullify_if_missing(
        counts_df.drop(SLICE), ["user_id"], "user_transaction_count"
    )


def _count_per_device(
    sliced_df: DataFrame, device_slices: Slices, is_purchase: Column
) -> DataFrame:
    aggregates = {"device_transaction_count": count_if(is_purchase)}
    distinct_counts = {"device_user_count": "user_id"}
    return _nullify_if_missing(
        device_slices.group_totals(sliced_df, aggregates, distinct_counts),
        ["device_id"],
        *aggregates,
        *distinct_counts,
    )


def with_user_counts(df: DataFrame) -> DataFrame:
    """Add ``user_transaction_count``: the user's purchase count over the whole table."""
    return _count_per_user(df, Slices(df, ["user_id"], [ROW_ID]))


def with_frequency_features(df: DataFrame) -> DataFrame:
    """Add purchase counts per user and device, and distinct users per device, over the whole table.

    These counts include future purchases; :func:`with_point_in_time_features` avoids this look-ahead.
    """
    device_slices, user_slices = run_concurrently(
        df.sparkSession,
        lambda: Slices(df, ["device_id"], [ROW_ID]),
        lambda: Slices(df, ["user_id"], [ROW_ID]),
    )
    return _count_per_user(
        _count_per_device(device_slices.assign(df), device_slices, lit(True)),
        user_slices,
    )


def _build_window_events(
    df: DataFrame, window_hours: float, in_velocity: Column
) -> DataFrame:
    """Build a window entry event (``_enters``) for each purchase, and a minimal exit event for each counted one."""
    if window_hours <= 0:
        raise ValueError("The velocity window must be longer than zero.")
    increment = (in_velocity & col("purchase_time").isNotNull()).cast("int")
    entry_events = df.withColumns(
        {"_moment": col("purchase_time"), "_enters": lit(True), "_step": increment}
    )
    exit_events = (
        df.dropna(subset=["device_id", "purchase_time"])
        .filter(in_velocity)
        .select(
            ROW_ID,
            "device_id",
            add_hours(col("purchase_time"), window_hours).alias("_moment"),
            lit(False).alias("_enters"),
            lit(-1).alias("_step"),
        )
    )
    return entry_events.unionByName(exit_events, allowMissingColumns=True)


def _compute_velocity(
    df: DataFrame, window_hours: float, n_rows: int | None, in_velocity: Column
) -> tuple[DataFrame, Slices]:
    """Return the purchases with their velocity, and the device slices they are still partitioned by."""
    velocity_col = f"device_velocity_{int(window_hours)}h"
    events = _build_window_events(df, window_hours, in_velocity)
    device_slices = Slices(
        events,
        ["device_id"],
        _EVENT_ORDER,
        2 * (df.count() if n_rows is None else n_rows),
    )
    # Devices that are not split across tasks need no exit events: an expanding frame counts their expired purchases.
    required_events = device_slices.mark_cut(events, "_is_cut").filter(
        "_enters OR _is_cut"
    )
    totals_df = device_slices.running_totals(
        device_slices.assign(required_events), {velocity_col: col("_step")}
    ).filter("_enters")
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{window_hours * 3600:.6f}' SECOND PRECEDING"
    expired_count = expr(
        f"coalesce(sum(_step) OVER (PARTITION BY {', '.join(device_slices.keys)} ORDER BY _moment {frame}), 0)"
    )
    velocity_df = totals_df.withColumn(
        velocity_col,
        col(velocity_col) - when(col("_is_cut"), 0).otherwise(expired_count),
    )
    return (
        _nullify_if_missing(velocity_df, ["device_id", "purchase_time"], velocity_col),
        device_slices,
    )


def with_device_velocity(df: DataFrame, window_hours: float = 24.0) -> DataFrame:
    """Add ``device_velocity_<hours>h``: the device's purchase count in the trailing window ending at this purchase.

    The window's lower bound is exclusive, and timestamp ties are broken by ID. Each purchase increments
    its device's count when it occurs and decrements it one window later, so the feature is a running sum.
    Unlike with a sliding frame, the cost per row does not depend on the device's purchase volume.
    """
    velocity_df, _ = _compute_velocity(df, window_hours, None, lit(True))
    return velocity_df.drop(*_TEMP_COLUMNS)


def with_device_features(
    df: DataFrame,
    window_hours: float = 24.0,
    n_rows: int | None = None,
    in_velocity: Column | bool = True,
) -> DataFrame:
    """Add the device's velocity, purchase count and distinct user count in a single shuffle.

    Only purchases that satisfy ``in_velocity`` count toward any velocity, including their own.
    """
    velocity_df, device_slices = _compute_velocity(
        df, window_hours, n_rows, lit(in_velocity)
    )
    return _count_per_device(velocity_df, device_slices, col("_enters")).drop(
        *_TEMP_COLUMNS
    )


def with_activity_features(
    df: DataFrame,
    window_hours: float = 24.0,
    n_rows: int | None = None,
    in_velocity: Column | bool = True,
) -> DataFrame:
    """Add all frequency and velocity features using one shuffle by device and then one by user."""
    device_features_df, user_slices = run_concurrently(
        df.sparkSession,
        lambda: with_device_features(df, window_hours, n_rows, in_velocity),
        lambda: Slices(df, ["user_id"], [ROW_ID], n_rows),
    )
    return _count_per_user(device_features_df, user_slices)


def with_device_history(df: DataFrame) -> DataFrame:
    """Add the device's cumulative purchase and distinct user counts, including the current purchase."""
    n_rows = df.count()
    has_timestamp = col("purchase_time").isNotNull()
    first_use_agg = {"_debut": F.min(when(has_timestamp, struct(*_PURCHASE_ORDER)))}
    is_first_use = col("user_id").isNotNull() & col("_debut")[ROW_ID].eqNullSafe(
        col(ROW_ID)
    )
    flagged_df = group_totals(
        df, ["device_id", "user_id"], first_use_agg, ROW_ID, n_rows
    ).withColumn("_debut", is_first_use)
    if not fits_one_task(df, n_rows):
        flagged_df = materialize(flagged_df, "debuts")
    increments = {
        "device_purchases_so_far": has_timestamp.cast("int"),
        "device_users_so_far": col("_debut").cast("int"),
    }
    counts_df = running_totals(
        flagged_df, ["device_id"], _PURCHASE_ORDER, increments, n_rows=n_rows
    )
    return _nullify_if_missing(
        counts_df.drop("_debut"), ["device_id", "purchase_time"], *increments
    )


def with_point_in_time_features(df: DataFrame) -> DataFrame:
    """Add cumulative user and device counts as of each purchase, ordered by timestamp and then ID.

    Purchases with a null timestamp get null counts and are excluded from the counts of other purchases.
    """
    device_history_df, user_slices = run_concurrently(
        df.sparkSession,
        lambda: with_device_history(df),
        lambda: Slices(df, ["user_id"], _PURCHASE_ORDER),
    )
    increments = {"user_purchases_so_far": col("purchase_time").isNotNull().cast("int")}
    counts_df = user_slices.running_totals(
        user_slices.assign(device_history_df), increments
    ).drop(SLICE)
    return _nullify_if_missing(counts_df, ["user_id", "purchase_time"], *increments)


def shop_features(
    purchases: DataFrame, ip_ranges: DataFrame | None, window_hours: float = 24.0
) -> DataFrame:
    """Clean raw purchases and add country, time, frequency and velocity features."""
    cleaning_result, lookup = run_concurrently(
        purchases.sparkSession,
        lambda: clean_purchases(purchases, unused=["referrer"]),
        lambda: None if ip_ranges is None else build_country_lookup(ip_ranges),
    )
    activity_df = with_activity_features(
        cleaning_result.rows, window_hours, cleaning_result.policy.n_rows
    )
    return with_country(with_ip_integer(with_time_features(activity_df)), lookup)
