import random

from riskloom.operators import rings
from riskloom.plans.sizing import create_local_df
from riskloom.sources.layouts import PURCHASES
from tests.support import at, column, collect_sorted_rows, table


def test_connected_components_converge_on_long_paths_and_stars(spark, any_limits):
    shuffled_nodes = random.Random(8).sample(range(100), 100)
    path_edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *zip(range(100, 160), range(101, 161)),
    ]
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    edges_df = create_local_df(
        spark, [*path_edges, *star_edges, *star_edges, (500, 500)], "a bigint, b bigint"
    )
    expected = {node: node // 100 * 100 for node in (*range(161), *range(200, 300))}
    assert collect_sorted_rows(rings.connected_components(edges_df)) == sorted(
        expected.items()
    )


def test_fraud_rings_count_all_member_purchases_and_do_not_link_on_null_devices(spark):
    rows = [(3, "A", 1), (2, "A", 0), (2, "B", 1), (7, "B", None)]
    rows += [(7, "own", 0), (7, None, 1), (8, None, 1), (9, "a", 0)]
    purchases = table(
        spark,
        PURCHASES,
        *(dict(zip(("user_id", "device_id", "is_fraud"), row)) for row in rows)
    )
    assert collect_sorted_rows(rings.fraud_rings(purchases)) == [
        (user, 2, 3, 3, 6, 3) for user in (2, 3, 7)
    ]
