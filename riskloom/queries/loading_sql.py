"""DuckDB SQL for the loading and cleaning queries."""

from riskloom.sources.layouts import (
    CARD_INPUTS,
    CARD_PAYMENTS,
    PURCHASE_UPDATES,
    PURCHASES,
    Layout,
)


def nan_to_null_sql(layout: Layout) -> str:
    """Return SQL that reads a table and replaces NaN with null."""
    columns = (
        f"if(isnan({name}), NULL, {name}) AS {name}" if data_type == "double" else name
        for name, data_type in layout.types.items()
    )
    return f"SELECT {', '.join(columns)} FROM {layout.name}"


def _deduplicate_sql(layout: Layout) -> str:
    dedup_columns = ", ".join(layout.columns[1:])
    return f"SELECT * FROM ({nan_to_null_sql(layout)}) QUALIFY row_id = min(row_id) OVER (PARTITION BY {dedup_columns})"


RAW_PURCHASES = nan_to_null_sql(PURCHASES)
RAW_CARDS = nan_to_null_sql(CARD_PAYMENTS)
DISTINCT_PURCHASES = _deduplicate_sql(PURCHASES)
DISTINCT_CARDS = _deduplicate_sql(CARD_PAYMENTS)


def _fill_value_sql(name: str, data_type: str) -> str:
    """Return a scalar subquery for a column's median or mode over the table ``kept``."""
    if name in ("user_id", "is_fraud"):
        return f"(SELECT floor(median({name}))::{data_type} FROM kept)"
    if data_type in ("double", "int"):
        return f"(SELECT median({name}::DOUBLE) FROM kept)"
    return f"(SELECT {name} FROM kept WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _clean_table_sql(layout: Layout) -> str:
    columns = (
        f"""CASE WHEN (SELECT 2 * count({name}) >= count(*) FROM kept)
            THEN coalesce({name}, {_fill_value_sql(name, layout.types[name])}) END AS {name}"""
        for name in layout.columns[1:]
    )
    return f"WITH kept AS MATERIALIZED ({_deduplicate_sql(layout)}) SELECT row_id, {', '.join(columns)} FROM kept"


CLEAN_PURCHASES = _clean_table_sql(PURCHASES)

CARD_CLEAN_JOB = _clean_table_sql(CARD_PAYMENTS)

CARD_VALUES = f"""
SELECT * FROM ({CARD_CLEAN_JOB}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(CARD_INPUTS)}))
"""


def _column_policy_sql(name: str, data_type: str) -> str:
    fill_type = {"string": "text", "timestamp_ntz": "time"}.get(data_type, "number")
    return f"""
    SELECT '{name}' AS column_name, count_if({name} IS NULL) / count(*) AS null_share,
        CASE WHEN null_share > 0.5 THEN 'drop' WHEN null_share = 0 THEN 'keep'
            ELSE '{"median" if fill_type == "number" else "mode"}' END AS treatment,
        CASE WHEN treatment IN ('median', 'mode') THEN {_fill_value_sql(name, data_type)} END AS fill_{fill_type}
    FROM kept"""


MISSING_VALUE_POLICY = f"""
WITH kept AS MATERIALIZED ({DISTINCT_PURCHASES})
SELECT column_name, null_share, treatment, fill_number, fill_text, fill_time
FROM ({" UNION ALL BY NAME ".join(_column_policy_sql(name, PURCHASES.types[name]) for name in PURCHASES.columns[1:])})
"""

NON_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, '{data_type}' AS data_type,
        count({name}) AS non_null, count(*) AS n_rows FROM ({nan_to_null_sql(layout)})"""
    for dataset, layout in (("shop", PURCHASES), ("card", CARD_PAYMENTS))
    for name, data_type in layout.types.items()
)

MISSING_VALUE_REPORT = f"""
SELECT dataset, column_name, n_rows - non_null AS missing,
    round_even(missing / n_rows * 100 * 1000, 0) / 1000 AS missing_pct,
    row_number() OVER (PARTITION BY dataset ORDER BY missing DESC, column_name)::INT AS place
FROM ({NON_NULL_COUNTS}) WHERE non_null < n_rows
"""

FIRST_PURCHASE_PER_KEY = f"""
SELECT * FROM ({RAW_PURCHASES}) WHERE row_id IN (SELECT min(row_id) FROM purchases GROUP BY user_id, device_id)
"""


def _parse_field_sql(position: int, pattern: str, data_type: str) -> str:
    field_expr = f"trim(fields[{position}], ' ')"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {data_type}) END"


_INTEGER_PATTERN = r"[+-]?\d+"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"

INGEST_PURCHASE_FILES = f"""
SELECT line_id AS row_id,
    {_parse_field_sql(1, _INTEGER_PATTERN, "BIGINT")} AS user_id,
    {_parse_field_sql(2, _TIMESTAMP_PATTERN, "TIMESTAMP")} AS signup_time,
    {_parse_field_sql(3, _TIMESTAMP_PATTERN, "TIMESTAMP")} AS purchase_time,
    {_parse_field_sql(4, _INTEGER_PATTERN + "([.][0-9]+)?", "DOUBLE")} AS purchase_value,
    nullif(fields[5], '') AS device_id,
    nullif(fields[6], '') AS channel,
    nullif(fields[7], '') AS browser,
    nullif(fields[8], '') AS sex,
    {_parse_field_sql(9, _INTEGER_PATTERN, "INT")} AS age,
    nullif(fields[10], '') AS ip_address,
    {_parse_field_sql(11, _INTEGER_PATTERN, "INT")} AS is_fraud
FROM (SELECT *, string_split(line_text, ',') AS fields FROM purchase_lines)
WHERE len(fields) = 11 AND fields[1] <> 'user_id'
"""

PARSE_IP_ADDRESSES = rf"""
SELECT row_id AS line_id, ip_address AS ip_text,
    CASE
        WHEN len(parts) = 4 THEN
            CASE WHEN list_transform(octets, lambda octet: octet::VARCHAR) = parts
            THEN ((octets[1]::BIGINT * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] END
        WHEN regexp_full_match(address, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(trunc(try_cast(address AS DOUBLE)) AS BIGINT)
    END AS ip_int
FROM (
    SELECT row_id, ip_address, trim(ip_address, ' ') AS address, string_split(address, '.') AS parts,
        list_transform(parts, lambda part: try_cast(part AS UTINYINT)) AS octets
    FROM ({INGEST_PURCHASE_FILES})
)
"""

LOAD_IP_RANGES = """
SELECT *,
    CASE WHEN upper_bound < lower_bound THEN 'inverted'
        WHEN upper_bound >= lead(lower_bound) OVER (ORDER BY lower_bound) THEN 'overlaps'
        ELSE 'ok' END AS status
FROM (
    SELECT trunc(lower_bound_ip_address)::BIGINT AS lower_bound, trunc(upper_bound_ip_address)::BIGINT AS upper_bound,
        country, count(*) OVER (PARTITION BY lower_bound) AS source_rows
    FROM ip_ranges
    QUALIFY row_number() OVER (PARTITION BY lower_bound ORDER BY upper_bound DESC, country DESC) = 1
)
"""

MERGE_PURCHASE_UPDATES = f"""
SELECT {", ".join(PURCHASES.columns)}, pulled_at
FROM ({RAW_PURCHASES} UNION ALL BY NAME {nan_to_null_sql(PURCHASE_UPDATES)})
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY pulled_at DESC NULLS LAST, update_id DESC) = 1
"""
