"""Check that each query with a reference SQL implementation returns the same rows as that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow.parquet as pq
import pytest

from riskloom.queries import catalog
from tests.support import assert_same_rows, run_sql

QUERIES = catalog.get_queries()

# Synthetic corruption: mostly null and constant columns, folds without fraud, and models without usable scores.
CORRUPTION_EXPRS = {
    "purchases": "if(row_id % 5 < 3, NULL, age) AS age, if(row_id % 5 < 3, NULL, sex) AS sex, row_id AS user_id",
    "card_payments": "if(row_id % 5 < 3, NULL, v13) AS v13, 0.1::DOUBLE AS v4",
    "model_scores": """
        if(dataset = 'card' AND fold IN (-1, 2), 0, is_fraud) AS is_fraud,
        CASE WHEN model_key = 'logreg_smote' THEN 0.5
            WHEN model_key <> 'trees_smote' OR fold < 0 THEN score END AS score
    """,
}


def _get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(_get_reference_sql(name), data_dir)
    )


@pytest.fixture(scope="module")
def damaged_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("damaged")
    for name in (
        *CORRUPTION_EXPRS,
        "ip_ranges",
        "saved_models",
        "model_inputs",
        "tree_nodes",
    ):
        replace_clause = (
            f"REPLACE ({CORRUPTION_EXPRS[name]})" if name in CORRUPTION_EXPRS else ""
        )
        pq.write_table(
            run_sql(f"SELECT * {replace_clause} FROM {name}", data_dir),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "card_exploration_job",
        "feature_redundancy_audit",
        "effect_shapes",
        "select_best_model",
        "publish_run_summary",
    ],
)
def test_query_matches_reference_sql_on_corrupted_tables(spark, damaged_dir, name):
    assert_same_rows(
        QUERIES[name](spark, damaged_dir),
        run_sql(_get_reference_sql(name), damaged_dir),
    )
