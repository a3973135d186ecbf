"""DuckDB SQL for the rule queries."""

from riskloom.queries.explanation_sql import WITH_SHOP_MODEL
from riskloom.queries.features_sql import SHOP_FEATURE_JOB

RULE_FLAGS = f"""
SELECT row_id, time_since_signup <= 1 AS new_account, device_velocity_24h >= 2 AS velocity_2,
    device_transaction_count >= 2 AS device_2, device_transaction_count >= 5 AS device_5,
    new_account OR velocity_2 AS new_account_or_velocity_2, new_account OR device_2 AS new_account_or_device_2, is_fraud
FROM ({SHOP_FEATURE_JOB})
"""

RULE_BACKTEST_JOB = f"""
SELECT rule, count(*) FILTER (fires) AS flagged, count(*) FILTER (fires AND is_fraud = 1) AS frauds_caught,
    flagged - frauds_caught AS legit_flagged, frauds_caught / nullif(sum(is_fraud), 0) AS recall,
    coalesce(frauds_caught / nullif(flagged, 0), 0) AS "precision"
FROM ({RULE_FLAGS}) UNPIVOT (fires FOR rule IN (COLUMNS(* EXCLUDE (row_id, is_fraud)))) GROUP BY 1
"""

UNCOVERED_FRAUD_PROFILE = f"""
SELECT is_fraud, count(*) AS n_rows, count(*) / class_rows AS share_of_class,
    median(time_since_signup) AS median_time_since_signup,
    median(device_transaction_count) AS median_device_transaction_count,
    median(device_velocity_24h) AS median_device_velocity_24h,
    median(purchase_value) AS median_purchase_value, median(age) AS median_age
FROM (SELECT *, count(*) OVER (PARTITION BY is_fraud) AS class_rows FROM ({SHOP_FEATURE_JOB}))
WHERE time_since_signup > 1 AND device_transaction_count < 2 GROUP BY is_fraud, class_rows
"""

ROUTE_PURCHASES = f"""
{WITH_SHOP_MODEL}
SELECT row_id, time_since_signup <= 1 AS new_account, device_velocity_24h >= 2 AS high_velocity,
    if(new_account OR high_velocity, NULL, score) AS score,
    CASE WHEN purchase_time <= signup_time + INTERVAL 60 SECOND THEN 'decline'
        WHEN new_account OR high_velocity THEN 'verify' WHEN predicted = 1 THEN 'review' ELSE 'approve' END AS decision
FROM scored
"""

RULE_MODEL_DISAGREEMENT = f"""
{WITH_SHOP_MODEL}
SELECT purchase_time::DATE AS purchase_day,
    count(*) FILTER (ruled AND predicted = 1) AS both_flag, count(*) FILTER (ruled AND predicted = 0) AS rules_only,
    count(*) FILTER (NOT ruled AND predicted = 1) AS model_only,
    count(*) FILTER (NOT ruled AND predicted = 0) AS neither,
    (rules_only + model_only) / count(*) AS disagreement_rate
FROM (SELECT *, time_since_signup <= 1 OR device_velocity_24h >= 2 AS ruled FROM scored) GROUP BY 1
"""

DEVICE_FREEZE_LIST = """
WITH timed AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY purchase_time, row_id) AS turn
    FROM purchases WHERE device_id IS NOT NULL AND purchase_time IS NOT NULL
), triggers AS (
    SELECT device_id, min(turn) AS trigger_turn, count(*) OVER (PARTITION BY device_id) AS accounts
    FROM timed GROUP BY device_id, user_id
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY trigger_turn) = 5
)
SELECT device_id, arg_min(row_id, turn) AS trigger_row_id, min(purchase_time) AS frozen_at, accounts,
    count(*) AS blocked, count(*) FILTER (is_fraud = 1) AS blocked_frauds,
    count(*) FILTER (is_fraud = 0) AS blocked_legit
FROM timed JOIN triggers USING (device_id) WHERE turn >= trigger_turn GROUP BY device_id, accounts
"""

FRAUD_RINGS = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY device_id) AS owner
    FROM purchases WHERE device_id IS NOT NULL QUALIFY user_id <> owner
), steps AS MATERIALIZED (
    SELECT user_id AS a, owner AS b FROM links UNION SELECT owner, user_id FROM links
), reached AS (
    (SELECT owner AS origin, owner AS user_id FROM links ANTI JOIN links other ON links.owner = other.user_id)
    UNION SELECT origin, b FROM reached JOIN steps ON a = user_id
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY 1
)
SELECT user_id, ring_id, ring_accounts, ring_devices, ring_purchases, ring_frauds
FROM members JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_accounts, count(DISTINCT device_id) AS ring_devices,
        count(*) AS ring_purchases, count(*) FILTER (is_fraud = 1) AS ring_frauds
    FROM members JOIN purchases USING (user_id) GROUP BY 1
) USING (ring_id)
"""
