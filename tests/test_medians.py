import math
from itertools import zip_longest

import numpy as np
import pytest

from riskloom.operators import cleaning
from riskloom.operators.quantiles import exact_medians
from riskloom.plans.sizing import create_local_df

COLUMNS = {
    "distinct": np.random.default_rng(0).lognormal(size=30_000),
    "odd": np.arange(5_001.0),
    "constant": np.full(5_000, 3.0),
    "two halves": np.repeat([0.0, 1.0], 2_500),
    "tie at the middle": np.concatenate([np.zeros(2_500), np.arange(1.0, 2_501)]),
    "infinite ends": np.repeat([-math.inf, 2.0, math.inf], [2_499, 2, 2_499]),
}


def test_medians_are_exact_when_only_samples_are_collected(spark, tight_limits):
    rows = zip_longest(
        *([None, math.nan, *values.tolist()] for values in COLUMNS.values()), []
    )
    df = create_local_df(
        spark, rows, ", ".join(f"`{name}` double" for name in [*COLUMNS, "empty"])
    )
    actual = exact_medians(
        df, {name: len(values) for name, values in COLUMNS.items()} | {"empty": 0}
    )
    assert actual == {name: np.median(values) for name, values in COLUMNS.items()}


def test_large_table_imputation_avoids_quantile_sketches(
    spark, tight_limits, monkeypatch
):
    rows = [(n, n - 100, n / 4, "ba"[n % 2]) for n in range(100)] + [
        (100, None, math.nan, None)
    ]
    df = create_local_df(
        spark, rows, "row_id int, whole int, value double, count string"
    )
    monkeypatch.setattr(
        cleaning, "exact_quantiles", lambda *_, **__: pytest.fail("Sketches were made.")
    )
    assert [
        column.fill for column in cleaning.fit_missing_value_policy(df).columns
    ] == [-51.0, 12.375, "a"]
