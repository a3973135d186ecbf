"""DuckDB SQL for the geography queries."""

from riskloom.queries.loading_sql import CLEAN_PURCHASES, LOAD_IP_RANGES, RAW_PURCHASES


def geolocate_sql(purchases_sql: str) -> str:
    """Return SQL that adds ``ip_int`` and ``country`` to a query, using an as-of join to the IP ranges."""
    return f"""
    SELECT p.*, CASE WHEN ip_int <= upper_bound THEN r.country ELSE 'Unknown' END AS country
    FROM (SELECT *, try_cast(trunc(ip_address) AS BIGINT) AS ip_int FROM ({purchases_sql})) p
    ASOF LEFT JOIN ({LOAD_IP_RANGES}) r ON ip_int >= lower_bound
    """


def _country_fraud_rates_sql(purchases_sql: str, min_transactions: int) -> str:
    return f"""
    SELECT country, count(is_fraud) AS transactions, count(*) FILTER (is_fraud = 1) AS frauds,
        round_even(frauds / transactions * 10000, 0) / 10000 AS fraud_rate
    FROM ({geolocate_sql(purchases_sql)}) GROUP BY country HAVING transactions >= {min_transactions}
    """


GEOLOCATE_PURCHASES = (
    f"SELECT row_id, ip_int, country FROM ({geolocate_sql(RAW_PURCHASES)})"
)

COUNTRY_MATCH_RATE = f"""
SELECT country <> 'Unknown' AS has_country, count(*) AS n_purchases,
    count(*) / (SELECT count(*) FROM purchases) AS share, avg(is_fraud) AS fraud_rate
FROM ({geolocate_sql(RAW_PURCHASES)}) GROUP BY 1
"""

FRAUD_RATE_BY_COUNTRY = _country_fraud_rates_sql(RAW_PURCHASES, 50)

RISKIEST_COUNTRIES = f"""
SELECT row_number() OVER (ORDER BY fraud_rate DESC, country)::INT AS place, *
FROM ({_country_fraud_rates_sql(CLEAN_PURCHASES, 100)}) QUALIFY place <= 10
"""
