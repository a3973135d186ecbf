"""DuckDB SQL for the feature and encoding queries."""

from riskloom.models.presets import FEATURES, SHOP
from riskloom.queries.geography_sql import geolocate_sql
from riskloom.queries.loading_sql import (
    CARD_CLEAN_JOB,
    CLEAN_PURCHASES,
    MERGE_PURCHASE_UPDATES,
    RAW_PURCHASES,
    nan_to_null_sql,
)
from riskloom.sources.layouts import CARD_INPUTS, PURCHASE_UPDATES, SHOP_FEATURES


def with_features_sql(purchases_sql: str) -> str:
    """Return SQL that adds time, frequency and velocity features to a query, using standard window functions."""
    return f"""
    SELECT *,
        hour(purchase_time)::INT AS hour_of_day,
        (isodow(purchase_time) - 1)::INT AS day_of_week,
        (epoch_us(purchase_time) - epoch_us(signup_time)) / 3600000000 AS time_since_signup,
        nullif(count(user_id) OVER (PARTITION BY user_id), 0) AS user_transaction_count,
        nullif(count(device_id) OVER (PARTITION BY device_id), 0) AS device_transaction_count,
        CASE WHEN device_id IS NOT NULL
            THEN count(DISTINCT user_id) OVER (PARTITION BY device_id) END AS device_user_count,
        CASE WHEN device_id IS NOT NULL AND purchase_time IS NOT NULL THEN
            count(user_id) OVER (PARTITION BY device_id, purchase_time ORDER BY row_id)
            + count(user_id) OVER (
                PARTITION BY device_id ORDER BY epoch_us(purchase_time)
                RANGE BETWEEN 86399999999 PRECEDING AND 1 PRECEDING
            )
        END AS device_velocity_24h
    FROM ({purchases_sql})
    """


RAW_FEATURES = with_features_sql(RAW_PURCHASES)
CLEAN_FEATURES = with_features_sql(geolocate_sql(CLEAN_PURCHASES))

SHOP_FEATURE_JOB = f"SELECT {', '.join(SHOP_FEATURES.columns)} FROM ({CLEAN_FEATURES})"

_NUMERIC = ", ".join(FEATURES[SHOP].numeric)
_AS_DOUBLES = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES[SHOP].numeric)
_CATEGORICAL = ", ".join(FEATURES[SHOP].categorical)

# The next two queries require a table named ``features``.
NUMERIC_VALUES = f"""
SELECT row_id, is_fraud, source_column, value
FROM (SELECT row_id, is_fraud, {_AS_DOUBLES} FROM features)
UNPIVOT INCLUDE NULLS (value FOR source_column IN ({_NUMERIC}))
"""
_LEVELS = f"""
SELECT row_id, source_column, level
FROM features UNPIVOT INCLUDE NULLS (level FOR source_column IN ({_CATEGORICAL}))
"""

PURCHASE_TIME_FEATURES = (
    f"SELECT row_id, hour_of_day, day_of_week, time_since_signup FROM ({RAW_FEATURES})"
)

FREQUENCY_FEATURES = f"""
SELECT row_id, user_transaction_count, device_transaction_count, device_user_count FROM ({RAW_FEATURES})
"""

DEVICE_VELOCITY = f"SELECT row_id, device_velocity_24h FROM ({RAW_FEATURES})"

POINT_IN_TIME_FEATURES = """
SELECT row_id, user_purchases_so_far, device_purchases_so_far, device_users_so_far
FROM purchases LEFT JOIN (
    SELECT row_id,
        count(*) OVER (PARTITION BY user_id ORDER BY purchase_time, row_id) AS user_purchases_so_far,
        nullif(count(device_id) OVER device, 0) AS device_purchases_so_far,
        CASE WHEN device_id IS NOT NULL THEN count(DISTINCT user_id) OVER device END AS device_users_so_far
    FROM purchases WHERE purchase_time IS NOT NULL
    WINDOW device AS (PARTITION BY device_id ORDER BY purchase_time, row_id)
) USING (row_id)
"""

_ACTIVITY = "user_transaction_count, device_transaction_count, device_user_count, device_velocity_24h"

REFRESH_DEVICE_FEATURES = f"""
SELECT row_id,
    CASE WHEN row_id IN (SELECT row_id FROM purchases) THEN 'updated' ELSE 'inserted' END AS change_kind, {_ACTIVITY}
FROM (
    SELECT row_id, {_ACTIVITY} FROM ({with_features_sql(MERGE_PURCHASE_UPDATES)})
    EXCEPT SELECT row_id, {_ACTIVITY} FROM ({RAW_FEATURES})
)
"""

_STANDARDISED = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"
    for name in CARD_INPUTS
)

STANDARD_SCALE_CARDS = (
    f"SELECT row_id, {_STANDARDISED}, is_fraud FROM ({CARD_CLEAN_JOB})"
)

MINMAX_SCALE_UPDATES = f"""
SELECT DISTINCT update_id,
    (purchase_value - least_value) / coalesce(nullif(value_span, 0), 1) AS purchase_value_scaled,
    (age - least_age) / coalesce(nullif(age_span, 0), 1) AS age_scaled
FROM ({nan_to_null_sql(PURCHASE_UPDATES)}), (
    SELECT min(purchase_value) AS least_value, max(purchase_value) - least_value AS value_span,
        min(age) AS least_age, max(age) - least_age AS age_span
    FROM ({RAW_PURCHASES})
)
"""

ONE_HOT_ENCODE_UPDATES = """
SELECT DISTINCT update_id,
    list_transform(levels.channel, lambda level: (level IS NOT DISTINCT FROM u.channel)::INT) AS channel_flags,
    list_transform(levels.browser, lambda level: (level IS NOT DISTINCT FROM u.browser)::INT) AS browser_flags,
    list_transform(levels.sex, lambda level: (level IS NOT DISTINCT FROM u.sex)::INT) AS sex_flags
FROM purchase_updates u, (
    SELECT list_sort(list_distinct(list(COLUMNS(['channel', 'browser', 'sex'])))) FROM purchases
) levels
"""

FOLD_RARE_LEVELS = f"""
WITH features AS MATERIALIZED ({SHOP_FEATURE_JOB}),
counts AS (
    SELECT source_column, level AS category, count(*) AS n_rows,
        100 * count(*) < (SELECT count(*) FROM features) AS infrequent
    FROM ({_LEVELS}) WHERE level IS NOT NULL GROUP BY 1, 2
)
SELECT *, source_column || '_' || if(infrequent, 'infrequent', category) AS feature,
    (dense_rank() OVER (PARTITION BY source_column ORDER BY infrequent, if(infrequent, '', category)) - 1)::INT
        AS indicator_no
FROM counts
"""

# Compute every input of the saved shop model for each row. Requires a table named ``features``.
SHOP_MODEL_VALUES = f"""
SELECT row_id, input_no, feature, input_kind, (value - center) / spread AS model_value, value AS display_value
FROM ({NUMERIC_VALUES}) JOIN model_inputs USING (source_column) WHERE dataset = 'shop'
UNION ALL
SELECT row_id, input_no, feature, input_kind, flag, flag
FROM (
    SELECT *,
        if(input_kind = 'category', hit, NOT bool_or(hit) OVER (PARTITION BY row_id, source_column))::DOUBLE AS flag
    FROM (
        SELECT *, input_kind = 'category' AND level IS NOT DISTINCT FROM category AS hit
        FROM ({_LEVELS}) JOIN model_inputs USING (source_column) WHERE dataset = 'shop'
    )
)
"""

APPLY_SAVED_PREPROCESSING = f"""
WITH features AS MATERIALIZED ({SHOP_FEATURE_JOB})
SELECT row_id, input_no, feature, model_value, display_value
FROM ({SHOP_MODEL_VALUES}) WHERE input_kind = 'numeric' OR model_value = 1
"""
