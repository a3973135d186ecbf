"""DuckDB SQL for the profiling queries."""

from riskloom.queries.features_sql import NUMERIC_VALUES, RAW_FEATURES, SHOP_FEATURE_JOB
from riskloom.queries.loading_sql import (
    CARD_CLEAN_JOB,
    CARD_VALUES,
    CLEAN_PURCHASES,
    DISTINCT_CARDS,
    DISTINCT_PURCHASES,
    NON_NULL_COUNTS,
    RAW_CARDS,
    RAW_PURCHASES,
)

TABLE_OVERVIEW = NON_NULL_COUNTS

DUPLICATE_COUNT = f"""
SELECT *, n_rows - distinct_rows AS duplicate_rows FROM (
    SELECT 'shop' AS dataset, (SELECT count(*) FROM purchases) AS n_rows, count(*) AS distinct_rows
    FROM ({DISTINCT_PURCHASES})
    UNION ALL
    SELECT 'card', (SELECT count(*) FROM card_payments), count(*) FROM ({DISTINCT_CARDS})
)
"""

CLASS_BALANCE = """
WITH labels AS (
    SELECT 'shop' AS dataset, is_fraud FROM purchases UNION ALL SELECT 'card', is_fraud FROM card_payments
), totals AS (
    SELECT dataset, count(*) AS total, count(*) FILTER (is_fraud = 0) AS legitimate FROM labels GROUP BY 1
)
SELECT dataset, is_fraud, count(*) AS n_rows, round_even(n_rows / total * 100 * 1000, 0) / 1000 AS pct,
    if(is_fraud = 1, legitimate / n_rows, 1) AS class_weight
FROM labels JOIN totals USING (dataset) WHERE is_fraud IS NOT NULL GROUP BY dataset, is_fraud, total, legitimate
"""


def _level_profile_sql(table_name: str) -> str:
    return f"""
    SELECT column_name, level, count(*) AS n_rows, avg(is_fraud) AS fraud_rate
    FROM {table_name} UNPIVOT (level FOR column_name IN (channel, browser, sex)) GROUP BY 1, 2
    """


RATE_BY_CATEGORY = _level_profile_sql("purchases")

SHARED_DEVICES = f"""
SELECT device_id, count(*) AS n_purchases, count(DISTINCT user_id) AS accounts,
    count(*) FILTER (is_fraud = 1) AS frauds, min(purchase_time) AS first_purchase, max(purchase_time) AS last_purchase
FROM ({DISTINCT_PURCHASES}) WHERE device_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

_RAW_VALUES = f"""
SELECT column_name, is_fraud, value FROM ({RAW_PURCHASES}) UNPIVOT (value FOR column_name IN (purchase_value, age))
UNION ALL
SELECT column_name, is_fraud, value FROM ({RAW_CARDS}) UNPIVOT (value FOR column_name IN (amount, elapsed_seconds))
"""

NUMERIC_HISTOGRAMS = f"""
WITH numbers AS ({_RAW_VALUES}), spans AS (
    SELECT column_name, CASE column_name WHEN 'amount' THEN 50 WHEN 'elapsed_seconds' THEN 48 ELSE 40 END AS bins,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM numbers GROUP BY 1
), counts AS (
    SELECT column_name, least(floor((value - low) * bins / (high - low)), bins - 1) AS bin, count(*) AS n
    FROM numbers JOIN spans USING (column_name) GROUP BY 1, 2
)
SELECT column_name, bin::INT AS bin, low + bin * (high - low) / bins AS lo, low + (bin + 1) * (high - low) / bins AS hi,
    coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(bins)) AS bin FROM spans) LEFT JOIN counts USING (column_name, bin)
"""

BOX_STATS_BY_CLASS = f"""
WITH numbers AS (SELECT * FROM ({_RAW_VALUES}) WHERE column_name <> 'elapsed_seconds'), boxes AS (
    SELECT column_name, is_fraud, count(*) AS n_rows,
        quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM numbers GROUP BY 1, 2
)
SELECT column_name, is_fraud, n_rows, q1, median, q3,
    least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM numbers JOIN boxes USING (column_name, is_fraud) GROUP BY 1, 2, 3, 4, 5, 6
"""

_CARD_CORRELATIONS = f"""
SELECT column_name, if(isnan(corr(value, is_fraud)), NULL, corr(value, is_fraud)) AS pearson
FROM ({CARD_VALUES}) GROUP BY 1
"""

TARGET_CORRELATION = f"""
SELECT side, row_number() OVER (PARTITION BY side ORDER BY sign * pearson, column_name)::INT AS place,
    column_name, pearson
FROM ({_CARD_CORRELATIONS}), (VALUES ('lowest', 1), ('highest', -1)) sides(side, sign)
WHERE pearson IS NOT NULL QUALIFY place <= 4
"""

SMALL_AMOUNT_SHARE = f"""
SELECT is_fraud, count(*) AS payments, count(*) FILTER (amount <= 1) AS small_payments,
    small_payments / payments AS small_share
FROM ({CARD_CLEAN_JOB}) GROUP BY 1
"""

SIGNUP_GAP_BUCKETS = """
SELECT bucket, lo::DOUBLE AS lo, hi::DOUBLE AS hi
FROM (VALUES (1, -1, 1), (2, 1, 6), (3, 6, 24), (4, 24, 168), (5, 168, 720), (6, 720, 1440), (7, 1440, 3000))
    buckets(bucket, lo, hi)
"""

SIGNUP_GAP_FRAUD_RATE = f"""
SELECT coalesce(bucket, 0) AS bucket, lo, hi, count(*) AS n_purchases, count(*) FILTER (is_fraud = 1) AS frauds,
    avg(is_fraud) AS fraud_rate
FROM ({RAW_FEATURES}) LEFT JOIN ({SIGNUP_GAP_BUCKETS}) ON time_since_signup > lo AND time_since_signup <= hi
WHERE is_fraud IS NOT NULL GROUP BY 1, 2, 3
"""

FEATURE_SUMMARY_BY_CLASS = f"""
WITH features AS ({SHOP_FEATURE_JOB})
SELECT source_column AS feature, population, count(*) AS n_rows, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q25, median(value) AS median,
    quantile_cont(value, 0.75) AS q75, max(value) AS maximum
FROM (SELECT *, unnest(['all', ['legitimate', 'fraud'][is_fraud + 1]]) AS population FROM ({NUMERIC_VALUES}))
WHERE population IS NOT NULL GROUP BY 1, 2
"""

FEATURE_REDUNDANCY_AUDIT = f"""
WITH features AS ({SHOP_FEATURE_JOB}), numbers AS MATERIALIZED ({NUMERIC_VALUES})
SELECT a.source_column AS feature_a, b.source_column AS feature_b,
    bool_and(a.value IS NOT DISTINCT FROM b.value) AS identical,
    count(DISTINCT a.value) <= 1 AS a_constant, count(DISTINCT b.value) <= 1 AS b_constant,
    CASE WHEN NOT (a_constant OR b_constant) THEN corr(a.value, b.value) END AS correlation
FROM numbers a JOIN numbers b ON a.row_id = b.row_id AND a.source_column < b.source_column GROUP BY 1, 2
"""


def _unpivot_statistics_sql(wide: str) -> str:
    """Return SQL that unpivots all columns except ``section`` and ``subject`` into one row per statistic."""
    return f"""
    SELECT * FROM (SELECT section, subject, COLUMNS(* EXCLUDE (section, subject))::DOUBLE FROM ({wide}))
    UNPIVOT INCLUDE NULLS (figure FOR statistic IN (COLUMNS(* EXCLUDE (section, subject))))
    """


def _build_profile_sql(
    dataset: str,
    raw_table: str,
    cleaned_sql: str,
    numeric_columns: str,
    *extra_sections: str,
) -> str:
    sections = [
        f"""SELECT 'missing' AS section, column_name AS subject, n_rows - non_null AS "nulls"
            FROM ({NON_NULL_COUNTS}) WHERE dataset = '{dataset}' AND non_null < n_rows""",
        f"""SELECT 'quality' AS section, 'table' AS subject, (SELECT count(*) FROM {raw_table}) AS raw_rows,
            count(*) AS clean_rows, (SELECT count(*) FROM {raw_table}) - count(*) AS duplicate_rows FROM cleaned""",
        """SELECT 'balance' AS section, subject, count(*) FILTER (is_fraud = class) AS "rows",
            "rows" / count(*) AS share
            FROM cleaned, (VALUES ('fraud', 1), ('legitimate', 0)) classes(subject, class) GROUP BY subject""",
        f"""SELECT 'numeric' AS section, subject, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
            quantile_cont(value, 0.25) AS q25, median(value) AS median, quantile_cont(value, 0.75) AS q75,
            max(value) AS max FROM cleaned UNPIVOT INCLUDE NULLS (value FOR subject IN ({numeric_columns})) GROUP BY subject""",
        *extra_sections,
    ]
    return f"WITH cleaned AS MATERIALIZED ({cleaned_sql}) {' UNION ALL '.join(map(_unpivot_statistics_sql, sections))}"


SHOP_EXPLORATION_JOB = _build_profile_sql(
    "shop",
    "purchases",
    CLEAN_PURCHASES,
    "purchase_value, age",
    """SELECT 'quality' AS section, 'table' AS subject, count(*) AS shared_devices,
        coalesce(sum(n), 0) AS shared_device_rows
        FROM (SELECT count(device_id) AS n FROM cleaned GROUP BY device_id HAVING n > 1)""",
    f"""SELECT column_name AS section, level AS subject, n_rows AS "rows", fraud_rate
        FROM ({_level_profile_sql("cleaned")})""",
)

CARD_EXPLORATION_JOB = _build_profile_sql(
    "card",
    "card_payments",
    CARD_CLEAN_JOB,
    "amount, elapsed_seconds",
    f"SELECT 'correlation' AS section, column_name AS subject, pearson FROM ({_CARD_CORRELATIONS})",
)
