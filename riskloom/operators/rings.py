"""Detect fraud rings: groups of accounts connected, directly or transitively, by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from riskloom.plans.scratch import materialize, successive_tables
from riskloom.plans.skew import fits_one_task, group_totals, skew_join
from riskloom.settings import LABEL


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the smallest connected node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Neither step increases the edge count,
    and the number of iterations is logarithmic in the length of the longest path.
    """
    src_col, dst_col = edge_list_df.columns
    oriented_df = edge_list_df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with successive_tables(edge_list_df.sparkSession) as store:
        edges_df = store(oriented_df.filter("high > low").distinct())
        while not _is_all_stars(edges_df):
            n_edges = edges_df.count()
            large_star_df = _large_star(edges_df, n_edges)
            edges_df = store(
                _small_star(
                    (
                        large_star_df
                        if fits_one_task(edges_df, n_edges)
                        else store(large_star_df)
                    ),
                    n_edges,
                )
            )
        edges_df = materialize(edges_df, "stars")
    roots_df = edges_df.select("low").distinct().select("low", "low")
    return edges_df.select("high", "low").union(roots_df).toDF("node", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_all_stars(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes_df.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame, n_edges: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = group_totals(
        _symmetrize_edges(edges_df),
        ["node"],
        {"least": F.min("neighbour")},
        spread_by="neighbour",
        n_rows=2 * n_edges,
    )
    return min_neighbour_df.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least(node, least) AS low"
    )


def _small_star(edges_df: DataFrame, n_edges: int) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = group_totals(
        edges_df, ["high"], {"least": F.min("low")}, spread_by="low", n_rows=n_edges
    )
    return min_neighbour_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def fraud_rings(purchases_df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return each account in a ring of two or more, with the ring's account, device, purchase and fraud counts.

    ``ring_id`` is the ring's smallest account id. Each device is represented by its ``owner``, its smallest
    account id, and each account maps to an ``anchor``, the smallest owner of its shared devices. Only accounts
    with multiple shared devices contribute edges, so the graph is a small fraction of the table,
    and a device shared by a million accounts is a single node.
    """
    usage_df = _device_usage(purchases_df, label_col)
    accounts_df = usage_df.groupBy("user_id").agg(
        F.min(when(col("shared"), col("owner"))).alias("anchor"),
        count_if(col("owner") == col("user_id")).alias("devices"),
        F.sum("purchases").alias("purchases"),
        F.sum("frauds").alias("frauds"),
    )
    accounts_df = materialize(accounts_df.filter(col("anchor").isNotNull()), "accounts")
    n_accounts = accounts_df.count()

    edges_df = skew_join(
        usage_df.filter("shared"),
        accounts_df.select("user_id", "anchor"),
        ["user_id"],
        spread_by="owner",
    )
    components_df = connected_components(
        edges_df.select("owner", "anchor")
    ).withColumnRenamed("node", "anchor")
    members_df = skew_join(
        accounts_df, components_df, ["anchor"], "user_id", "left", n_accounts
    )
    members_df = members_df.withColumn("ring_id", coalesce("component", "anchor"))
    if not fits_one_task(members_df, n_accounts):
        members_df = materialize(members_df, "members")
    aggregates = {
        "ring_accounts": count("*"),
        "ring_devices": F.sum("devices"),
        "ring_purchases": F.sum("purchases"),
        "ring_frauds": F.sum("frauds"),
    }
    return group_totals(
        members_df, ["ring_id"], aggregates, "user_id", n_accounts
    ).select("user_id", "ring_id", *aggregates)


def _device_usage(purchases_df: DataFrame, label_col: str) -> DataFrame:
    """Count purchases and frauds per account and device, adding the device's ``owner`` and ``shared`` flag."""
    user_devices_df = materialize(
        purchases_df.filter(col("user_id").isNotNull())
        .groupBy("device_id", "user_id")
        .agg(
            count("*").alias("purchases"), count_if(col(label_col) == 1).alias("frauds")
        ),
        "pairings",
    )
    device_stats_df = group_totals(
        user_devices_df,
        ["device_id"],
        {"owner": F.min("user_id"), "users": count("*")},
        "user_id",
    )
    has_device = col("device_id").isNotNull()
    usage_df = device_stats_df.select(
        "user_id",
        "purchases",
        "frauds",
        when(has_device, col("owner")).alias("owner"),
        (has_device & (col("users") > 1)).alias("shared"),
    )
    return materialize(usage_df, "usage")
