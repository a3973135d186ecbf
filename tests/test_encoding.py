import math

import pytest

from riskloom.operators.encoding import Encoding, FeatureSet, fit_encoding
from riskloom.plans.sizing import create_local_df
from riskloom.sources.tables import MissingColumnsError


def encode(spark, features, fit_values, transform_values, data_type):
    def make_df(values):
        return create_local_df(spark, enumerate(values), f"row_id int, x {data_type}")

    encoded_df = fit_encoding(make_df(fit_values), features).apply(
        make_df(transform_values), keep=["row_id"]
    )
    return encoded_df.orderBy("row_id").drop("row_id").toArrow().to_pydict()


def test_standard_scaling_uses_population_stddev(spark):
    scaled = encode(
        spark,
        FeatureSet(("x",)),
        [1.0, 2.0, 3.0, 4.0, math.nan],
        [1.0, 2.5, None, math.nan],
        "double",
    )
    assert scaled == {"x": [pytest.approx(-1.3416, abs=1e-4), 0.0, None, None]}


def test_min_max_scaling_does_not_clip(spark):
    assert encode(
        spark, FeatureSet(("x",), scaler="minmax"), [10, 20], [5, 20, 40], "int"
    ) == {"x": [-0.5, 1.0, 3.0]}


@pytest.mark.parametrize("scaler", ["standard", "minmax"])
def test_scales_constant_columns_to_zero_and_all_null_columns_to_null(spark, scaler):
    assert encode(
        spark, FeatureSet(("x",), scaler=scaler), [0.1] * 21, [0.1], "double"
    ) == {"x": [0.0]}
    assert encode(
        spark, FeatureSet(("x",), scaler=scaler), [None], [0.1], "double"
    ) == {"x": [None]}


def test_unseen_levels_encode_as_all_zeros(spark):
    indicators = encode(
        spark,
        FeatureSet(categorical=("x",)),
        ["b", "St. A's", "", None],
        ["b", "new", None],
        "string",
    )
    assert list(indicators.items()) == [
        ("x_", [0, 0, 0]),
        ("x_St. A's", [0, 0, 0]),
        ("x_b", [1, 0, 0]),
    ]


@pytest.mark.parametrize("min_frequency", [0.07, 7])
def test_groups_only_levels_strictly_below_min_frequency(spark, min_frequency):
    levels = ["common"] * 87 + ["edge"] * 7 + ["rare"] * 6
    features = FeatureSet(categorical=("x",), min_frequency=min_frequency)
    indicators = encode(spark, features, levels, ["edge", "rare", "new"], "string")
    assert indicators == {
        "x_common": [0, 0, 0],
        "x_edge": [1, 0, 0],
        "x_infrequent": [0, 1, 1],
    }


def test_level_name_does_not_collide_with_infrequent_column(spark):
    features = FeatureSet(categorical=("x",), min_frequency=2)
    assert (
        len(
            encode(
                spark,
                features,
                ["infrequent", "infrequent", "rare"],
                ["rare"],
                "string",
            )
        )
        == 2
    )


def test_avoids_case_insensitive_column_name_collisions(spark):
    assert encode(
        spark, FeatureSet(categorical=("x",)), ["F", "f"], ["f"], "string"
    ) == {"x_F": [0], "x_f_": [1]}


def test_encoding_round_trips_through_dataframe(spark):
    df = create_local_df(
        spark,
        [(0, 1.0, "a", 0), (1, 4.0, "b", 1)],
        "row_id int, x double, y string, is_fraud int",
    )
    features = FeatureSet.all_but_label(df)
    assert features == FeatureSet(("x",), ("y",))
    encoding = fit_encoding(df, features)
    assert Encoding.from_frame(encoding.to_frame(spark, "mine"), "mine") == encoding
    with pytest.raises(LookupError, match="other"):
        Encoding.from_frame(encoding.to_frame(spark, "mine"), "other")
    with pytest.raises(MissingColumnsError, match="is_fraud"):
        features.select(df.drop("is_fraud"))


def test_rejects_unknown_scaler():
    with pytest.raises(ValueError, match="robust"):
        FeatureSet(("x",), scaler="robust")
