"""DuckDB reference SQL for the scoring and explanation queries.

Shapley values are computed from the definition, by enumerating every subset of the features on each leaf's path.
"""

from riskloom.queries.evaluation_sql import OUTCOME
from riskloom.queries.features_sql import CLEAN_FEATURES, SHOP_MODEL_VALUES
from riskloom.queries.loading_sql import CARD_CLEAN_JOB, RAW_CARDS
from riskloom.queries.profiling_sql import SIGNUP_GAP_BUCKETS
from riskloom.sources.layouts import CARD_INPUTS

_CARD_MODEL_VALUES = f"""
SELECT row_id, input_no, feature, (value - center) / spread AS model_value, value AS display_value
FROM (SELECT * FROM features UNPIVOT INCLUDE NULLS (value FOR source_column IN ({", ".join(CARD_INPUTS)})))
JOIN model_inputs USING (source_column) WHERE dataset = 'card'
"""


def model_scoring_ctes(dataset: str, features_sql: str, model_values_sql: str) -> str:
    """Build a WITH clause that defines ``features``, ``scored``, ``base`` and ``explained`` for a saved model."""
    return f"""
    WITH RECURSIVE features AS MATERIALIZED ({features_sql}),
    inputs AS MATERIALIZED ({model_values_sql}),
    model AS (SELECT * FROM saved_models WHERE dataset = '{dataset}'),
    nodes AS MATERIALIZED (SELECT * FROM tree_nodes WHERE dataset = '{dataset}'),
    branches AS MATERIALIZED (
        SELECT child.node_id AS child, parent.node_id AS parent, parent.feature, parent.split_value,
            parent.missing_left, child.node_no = parent.left_no AS is_left, child.cover / parent.cover AS share
        FROM nodes parent JOIN nodes child
            ON child.tree_no = parent.tree_no AND child.node_no IN (parent.left_no, parent.right_no)
    ),
    steps AS (
        SELECT node_id AS leaf, branches.* FROM nodes JOIN branches ON child = node_id WHERE is_leaf
        UNION ALL
        SELECT leaf, branches.* FROM steps JOIN branches ON branches.child = steps.parent
    ),
    players AS MATERIALIZED (
        SELECT leaf, feature, product(share) AS share,
            (1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1))::INT AS player
        FROM steps GROUP BY 1, 2
    ),
    leaves AS MATERIALIZED (
        SELECT node_id AS leaf, leaf_value, count(player)::INT AS n_players, coalesce(product(share), 1) AS share
        FROM nodes LEFT JOIN players ON leaf = node_id WHERE is_leaf GROUP BY 1, 2
    ),
    visits AS MATERIALIZED (
        SELECT row_id, leaf,
            bit_or(if(coalesce(model_value <= split_value, missing_left) = is_left, 0, player)) AS strays
        FROM inputs JOIN (SELECT * FROM steps JOIN players USING (leaf, feature)) USING (feature) GROUP BY 1, 2
    ),
    base AS (
        SELECT threshold, base_margin + sum(leaf_value * share) AS base_value,
            base_margin + sum(if(n_players = 0, leaf_value, 0)) AS constant
        FROM model, leaves GROUP BY threshold, base_margin
    ),
    scored AS (
        SELECT features.*, constant + total AS margin, 1 / (1 + exp(-margin)) AS score,
            (score >= threshold)::INT AS predicted
        FROM base, features JOIN (
            SELECT row_id, sum(leaf_value ORDER BY leaf) AS total
            FROM visits JOIN leaves USING (leaf) WHERE strays = 0 GROUP BY 1
        ) USING (row_id)
    ),
    worths AS MATERIALIZED (
        SELECT leaf, n_players, strays, known,
            leaf_value * product(if(known & player = 0, players.share, (strays & player = 0)::DOUBLE)) AS worth
        FROM (
            SELECT *, unnest(range(1 << n_players)) AS known
            FROM (SELECT DISTINCT leaf, strays FROM visits) JOIN leaves USING (leaf)
        ) JOIN players USING (leaf)
        GROUP BY leaf, n_players, strays, known, leaf_value
    ),
    payoffs AS (
        SELECT a.leaf, a.strays, feature,
            sum((b.worth - a.worth) * gamma(bit_count(a.known) + 1) * gamma(a.n_players - bit_count(a.known))
                / gamma(a.n_players + 1)) AS payoff
        FROM worths a JOIN players USING (leaf)
        JOIN worths b ON b.leaf = a.leaf AND b.strays = a.strays AND b.known = a.known + player
        WHERE a.known & player = 0 GROUP BY 1, 2, 3
    ),
    explained AS MATERIALIZED (
        SELECT row_id, input_no, feature, display_value AS feature_value,
            if(abs(total) >= 1e-12, total, 0) AS attribution,
            if(attribution > 0, 'toward fraud', 'toward legit') AS direction,
            row_number() OVER (PARTITION BY row_id ORDER BY abs(attribution) DESC, input_no)::INT AS place
        FROM inputs LEFT JOIN (
            SELECT row_id, feature, sum(payoff) AS total FROM visits JOIN payoffs USING (leaf, strays) GROUP BY 1, 2
        ) USING (row_id, feature)
    ),
    importance AS (
        SELECT '{dataset}' AS dataset, feature, avg(abs(attribution)) AS mean_abs_attribution,
            avg(attribution) AS mean_attribution,
            row_number() OVER (ORDER BY mean_abs_attribution DESC, input_no)::INT AS place
        FROM explained GROUP BY feature, input_no
    ),
    cases AS (
        SELECT {OUTCOME} AS outcome, * FROM scored WHERE is_fraud IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY outcome ORDER BY margin * (1 - 2 * predicted), row_id) = 1
    )
    """


WITH_SHOP_MODEL = model_scoring_ctes("shop", CLEAN_FEATURES, SHOP_MODEL_VALUES)
WITH_CARD_MODEL = model_scoring_ctes("card", CARD_CLEAN_JOB, _CARD_MODEL_VALUES)
WITH_CARD_MODEL_ON_RAW_ROWS = model_scoring_ctes("card", RAW_CARDS, _CARD_MODEL_VALUES)


def _union_both_models(select_sql: str) -> str:
    return (
        f"({WITH_SHOP_MODEL} {select_sql}) UNION ALL ({WITH_CARD_MODEL} {select_sql})"
    )


SCORE_CARDS = (
    f"{WITH_CARD_MODEL_ON_RAW_ROWS} SELECT row_id, margin, score, predicted FROM scored"
)

SCORE_PURCHASES = (
    f"{WITH_SHOP_MODEL} SELECT row_id, margin, score, predicted FROM scored"
)

TREE_IMPORTANCE = """
SELECT dataset, feature,
    coalesce(COLUMNS('gain|weight|cover') / nullif(sum(COLUMNS('gain|weight|cover')) OVER (PARTITION BY dataset), 0), 0)
FROM (
    SELECT dataset, feature, avg(n.gain) AS gain, count(node_id) AS weight, avg(n.cover) AS cover,
        sum(n.gain) AS total_gain, sum(n.cover) AS total_cover
    FROM model_inputs LEFT JOIN (SELECT * FROM tree_nodes WHERE NOT is_leaf) n USING (dataset, feature) GROUP BY 1, 2
)
"""

CARD_ATTRIBUTIONS = f"""
{WITH_CARD_MODEL_ON_RAW_ROWS} SELECT row_id, feature, feature_value, attribution, base_value FROM explained, base
"""

ATTRIBUTION_IMPORTANCE = _union_both_models("""
SELECT *, mean_abs_attribution / sum(mean_abs_attribution) OVER () AS share,
    sum(mean_abs_attribution) OVER (ORDER BY place) / sum(mean_abs_attribution) OVER () AS cumulative_share,
    (mean_abs_attribution - min(mean_abs_attribution) OVER ())
        / (max(mean_abs_attribution) OVER () - min(mean_abs_attribution) OVER ()) AS scaled
FROM importance
""")

IMPORTANCE_RANK_CORRELATION = _union_both_models(f"""
SELECT dataset, count(*)::INT AS n_features, corr(by_gain, by_attribution) AS spearman
FROM (
    SELECT dataset, rank() OVER (ORDER BY gain) - rank() OVER (ORDER BY gain DESC) AS by_gain,
        rank() OVER (ORDER BY mean_abs_attribution) - rank() OVER (ORDER BY mean_abs_attribution DESC) AS by_attribution
    FROM importance JOIN ({TREE_IMPORTANCE}) USING (dataset, feature)
) GROUP BY 1
""")

EXPLAIN_SHOP_JOB = f"""
{WITH_SHOP_MODEL}
SELECT feature, gain, mean_abs_attribution, rank() OVER (ORDER BY gain DESC)::INT AS gain_rank,
    rank() OVER (ORDER BY mean_abs_attribution DESC)::INT AS attribution_rank, gain_rank - attribution_rank AS rank_gap
FROM importance JOIN ({TREE_IMPORTANCE}) USING (dataset, feature) QUALIFY place <= 15
"""

EXPLAIN_CARD_JOB = f"""
{WITH_CARD_MODEL}
SELECT outcome, place, row_id, is_fraud, score, feature, feature_value, attribution, direction
FROM cases JOIN explained USING (row_id) WHERE place <= 6
"""

TOP_CONTRIBUTORS = f"""
{WITH_SHOP_MODEL} SELECT row_id, place, feature, feature_value, attribution, direction FROM explained WHERE place <= 6
"""

CONTRIBUTION_WATERFALL = f"""
{WITH_CARD_MODEL_ON_RAW_ROWS}
SELECT row_id, step, feature, contribution,
    base_value + sum(contribution) OVER so_far - contribution AS start_margin,
    base_value + sum(contribution) OVER so_far AS end_margin
FROM base, (
    SELECT row_id, least(place, 10) AS step, if(place < 10, feature, 'other inputs') AS feature,
        sum(attribution) AS contribution
    FROM explained JOIN scored USING (row_id) WHERE predicted = 1 GROUP BY 1, 2, 3
)
WINDOW so_far AS (PARTITION BY row_id ORDER BY step)
"""

CASE_CONTRAST = f"""
{WITH_SHOP_MODEL}
SELECT outcome, row_id, is_fraud, score, time_since_signup, device_transaction_count, device_velocity_24h,
    purchase_value, country
FROM cases
"""

EFFECT_SHAPES = _union_both_models(f""",
leaders AS (SELECT * FROM explained WHERE feature IN (SELECT feature FROM importance WHERE place <= 3)),
kinds AS (
    SELECT feature, count(DISTINCT feature_value) <= 20 AND feature <> 'time_since_signup' AS exact,
        quantile_cont(feature_value, [0, 0.1, 0.25, 0.5, 0.75, 0.9, 1]::DOUBLE[]) AS edges
    FROM leaders GROUP BY 1
),
intervals AS (
    SELECT feature, unnest(edges[1:6]) AS lo, unnest(edges[2:7]) AS hi
    FROM kinds WHERE NOT exact AND feature <> 'time_since_signup'
    UNION ALL SELECT 'time_since_signup', lo, hi FROM ({SIGNUP_GAP_BUCKETS})
)
SELECT (SELECT dataset FROM model) AS dataset, feature,
    row_number() OVER (PARTITION BY feature ORDER BY hi)::INT AS bucket_no, lo, hi, count(*) AS n_rows,
    avg(attribution) AS mean_attribution, if(mean_attribution > 0, 'toward fraud', 'toward legit') AS direction
FROM (
    SELECT feature, lo, hi, attribution FROM leaders JOIN intervals USING (feature)
    WHERE feature_value > lo AND feature_value <= hi
    UNION ALL
    SELECT feature, feature_value, feature_value, attribution FROM leaders JOIN kinds USING (feature)
    WHERE exact AND feature_value IS NOT NULL
) GROUP BY feature, lo, hi
""")

EFFECT_VERSUS_OUTCOME = f"""
{WITH_SHOP_MODEL}
SELECT feature, lo::BIGINT AS lo, hi::BIGINT AS hi, count(*) AS n_rows, avg(attribution) AS mean_attribution,
    if(mean_attribution > 0, 'toward fraud', 'toward legit') AS direction, avg(is_fraud) AS fraud_rate
FROM (
    SELECT row_id, feature, lo, hi, attribution FROM explained, ({SIGNUP_GAP_BUCKETS})
    WHERE feature = 'time_since_signup' AND feature_value > lo AND feature_value <= hi
    UNION ALL
    SELECT row_id, feature, feature_value, feature_value, attribution FROM explained
    WHERE feature IN ('device_transaction_count', 'device_velocity_24h')
) JOIN features USING (row_id) GROUP BY 1, 2, 3
"""
