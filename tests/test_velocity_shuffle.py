import pytest

from riskloom.operators.features import with_device_velocity
from riskloom.plans.scratch import materialize
from riskloom.plans.sizing import create_local_df
from tests.support import at, column, measure_shuffle_bytes


def test_purchases_without_device_skew_are_shuffled_once(spark):
    time_expr = "timestampadd(SECOND, pmod(hash(id), 9999999), TIMESTAMP_NTZ '2024-01-01') AS purchase_time"
    df = materialize(
        spark.range(20_000).selectExpr(
            "id AS row_id", "sha2(string(id), 256) AS device_id", time_expr
        )
    )
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: df.repartition("device_id").toArrow()
    )
    assert (
        measure_shuffle_bytes(spark, lambda: with_device_velocity(df).toArrow())
        < 1.4 * single_shuffle_bytes
    )


@pytest.mark.parametrize("window", [0.5, 24])
def test_velocity_is_correct_for_skewed_and_unskewed_devices(spark, any_limits, window):
    hours = [9 * 24 - 12 + offset for offset in (0, 0, 0.5, 24, 24.5)]
    rows = [
        (n, "busy" if n % 2 else f"quiet {n // 4}", hours[n % 5]) for n in range(120)
    ]
    schema = "row_id bigint, device_id string, purchase_time timestamp_ntz"
    df = create_local_df(
        spark, [(row_id, device, at(hour)) for row_id, device, hour in rows], schema
    )
    expected = [
        sum(
            other_device == device
            and hour - window < other_hour
            and (other_hour, other_id) <= (hour, row_id)
            for other_id, other_device, other_hour in rows
        )
        for row_id, device, hour in rows
    ]
    assert (
        column(with_device_velocity(df, window), f"device_velocity_{int(window)}h")
        == expected
    )
