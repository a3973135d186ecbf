import pytest

from riskloom.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", [name for name in vars(queries_sql) if name.isupper()])
def test_corpus_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        getattr(queries, name.lower())(spark, data_dir),
        run_sql(getattr(queries_sql, name), data_dir),
    )
