from riskloom.operators.rebalancing import smote
from riskloom.plans.scratch import materialize
from tests.support import measure_shuffle_bytes


def test_smote_shuffles_only_indices_of_synthetic_rows(spark, tight_limits):
    columns = [
        "id AS row_id",
        "array(rand(1), rand(20)) AS inputs",
        "int(id < 100) AS is_fraud",
    ]
    balanced_df = smote(
        materialize(spark.range(100_200, numPartitions=2).selectExpr(*columns))
    )
    results = []
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: results.append(balanced_df.toArrow()))
        < 10 * 100_000
    )
    assert results[0]["row_id"].null_count == 100_000
