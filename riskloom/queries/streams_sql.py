"""DuckDB SQL for the expected results of the streaming jobs after all input has been processed."""

from riskloom.queries.explanation_sql import (
    WITH_CARD_MODEL_ON_RAW_ROWS,
    model_scoring_ctes,
)
from riskloom.queries.features_sql import (
    RAW_FEATURES,
    SHOP_MODEL_VALUES,
    with_features_sql,
)
from riskloom.queries.geography_sql import geolocate_sql
from riskloom.queries.loading_sql import (
    INGEST_PURCHASE_FILES,
    PARSE_IP_ADDRESSES,
    RAW_CARDS,
    RAW_PURCHASES,
)
from riskloom.sources.layouts import CARD_INPUTS

STREAM_PURCHASE_FILES = f"""
SELECT file_name, count(*) FILTER (coalesce(line_text, '') = '' OR starts_with(line_text, 'user_id,')) AS skipped,
    count(*) - skipped - count(row_id) AS rejected, count(row_id) AS loaded,
    count(row_id) - count(purchase_time) AS without_time, max(purchase_time) AS latest_purchase
FROM purchase_lines LEFT JOIN ({INGEST_PURCHASE_FILES}) ON row_id = line_id GROUP BY 1
"""

STREAM_DEDUP_CARDS = f"""
SELECT min(row_id) AS row_id, elapsed_seconds, amount, is_fraud, count(*) AS copies
FROM ({RAW_CARDS}) GROUP BY {", ".join(CARD_INPUTS)}, is_fraud
"""

STREAM_CARD_ALERTS = f"""
{WITH_CARD_MODEL_ON_RAW_ROWS}
SELECT row_id, amount, score, feature AS main_reason, attribution
FROM scored JOIN explained USING (row_id) WHERE predicted = 1
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY attribution DESC, input_no) = 1
"""

STREAM_RULE_ALERTS = f"""
SELECT row_id, device_id, purchase_time,
    coalesce(purchase_time <= signup_time + INTERVAL 1 HOUR, false) AS new_account, device_velocity_24h
FROM ({RAW_FEATURES}) WHERE new_account OR device_velocity_24h >= 2
"""

STREAM_DEVICE_PROFILES = """
SELECT device_id, count(*) AS device_transaction_count, count(DISTINCT user_id) AS device_user_count,
    count(*) FILTER (is_fraud = 1) AS frauds, min(purchase_time) AS first_purchase, max(purchase_time) AS last_purchase
FROM purchases WHERE device_id IS NOT NULL GROUP BY 1
"""

STREAM_COUNTRY_FRAUD_RATES = f"""
SELECT purchase_time::DATE AS purchase_day, country, count(*) AS n_purchases, count(is_fraud) AS labelled,
    count(*) FILTER (is_fraud = 1) AS frauds, avg(is_fraud) AS fraud_rate
FROM ({geolocate_sql(RAW_PURCHASES)}) WHERE purchase_time IS NOT NULL GROUP BY 1, 2
"""

_PURCHASES_WITH_INGESTED_LINES = f"""
SELECT lines.* REPLACE (ip_int::DOUBLE AS ip_address), true AS is_line
FROM ({INGEST_PURCHASE_FILES}) lines JOIN ({PARSE_IP_ADDRESSES}) ON line_id = row_id
UNION ALL BY NAME
SELECT row_id - (1::BIGINT << 62) AS row_id, user_id, device_id, purchase_time FROM purchases
"""

STREAM_PURCHASE_SCORES = f"""
{model_scoring_ctes("shop", f"SELECT * FROM ({with_features_sql(geolocate_sql(_PURCHASES_WITH_INGESTED_LINES))}) WHERE is_line", SHOP_MODEL_VALUES)}
SELECT row_id, country, time_since_signup, user_transaction_count, device_transaction_count, device_user_count,
    device_velocity_24h, score, predicted
FROM scored
"""
