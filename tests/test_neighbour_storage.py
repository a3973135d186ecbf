from pathlib import Path
from urllib.parse import urlparse

from riskloom.operators.neighbours import nearest_neighbours
from riskloom.plans.scratch import materialize, scratch_folder


def test_search_cleans_up_temporary_vector_files(spark):
    vector_expr = (
        f"array({', '.join(f'randn({100 * dim})' for dim in range(30))}) AS vector"
    )
    points = materialize(
        spark.range(4_000, numPartitions=2).selectExpr("id", "0 AS label", vector_expr)
    )
    scratch_dir = Path(urlparse(scratch_folder(spark, "probe")).path).parent
    existing_files = set(scratch_dir.rglob("*.parquet"))
    assert nearest_neighbours(points, k=3).count() == 12_000
    assert (
        0
        < sum(
            path.stat().st_size
            for path in set(scratch_dir.rglob("*.parquet")) - existing_files
        )
        < 4_000 * 30 * 8 / 2
    )
