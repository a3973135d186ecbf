"""DuckDB SQL for the sampling queries whose results do not depend on the random seed."""

from riskloom.queries.features_sql import STANDARD_SCALE_CARDS
from riskloom.queries.loading_sql import CLEAN_PURCHASES
from riskloom.sources.layouts import CARD_INPUTS

MINORITY_NEIGHBOURS = f"""
WITH frauds AS MATERIALIZED (
    SELECT row_id, list_transform([{", ".join(CARD_INPUTS)}], lambda value: coalesce(value, 0)) AS point
    FROM ({STANDARD_SCALE_CARDS}) WHERE is_fraud = 1
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_row_id)::INT AS place,
    neighbour_row_id, distance
FROM (
    SELECT a.row_id, b.row_id AS neighbour_row_id, list_distance(a.point, b.point) AS distance
    FROM frauds a JOIN frauds b ON a.row_id <> b.row_id
)
QUALIFY place <= 5
"""

SHOP_TRAINING_SET_JOB = f"""
WITH classes AS (
    SELECT is_fraud, count(*) AS n, sum(n) OVER () AS total FROM ({CLEAN_PURCHASES}) GROUP BY 1
), shares AS (
    SELECT *, (total + 4) // 5 AS n_test, n * n_test // total AS whole, n * n_test % total AS remainder FROM classes
), quotas AS (
    SELECT is_fraud, n,
        whole + (row_number() OVER (ORDER BY remainder DESC, is_fraud DESC) <= n_test - sum(whole) OVER ())::INT AS test
    FROM shares
)
SELECT is_fraud,
    (n - test)::BIGINT AS count_before,
    round_even((n - test) / sum(n - test) OVER () * 100 * 1000, 0) / 1000 AS pct_before,
    (max(n - test) OVER ())::BIGINT AS count_after, 50::DOUBLE AS pct_after,
    test::BIGINT AS count_test, round_even(test / sum(test) OVER () * 100 * 1000, 0) / 1000 AS pct_test
FROM quotas
"""
