"""Identity resolution: group profiles that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.folders import materialize
from boxtally.operators.components import label_connected_components
from boxtally.operators.joins import lookup_join
from boxtally.sources.shop import Shop


def _with_group_min_node(
    df: DataFrame, group_col: str, node_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``node_col`` per ``group_col`` as ``output_col``. Rows with a null key keep their own node."""
    groups = df.groupBy(group_col).agg(
        F.min(node_col).alias(output_col), F.max(node_col).alias("highest")
    )
    multi_node_groups = groups.filter(f"{output_col} != highest").drop("highest")
    return lookup_join(df, multi_node_groups, [group_col], "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def link_profiles(profiles: DataFrame) -> DataFrame:
    """Return each ``profile_id`` with its group ID (the group's lowest profile ID) and group size.

    Profiles with the same customer ID are first merged into one account. Accounts that share an email are then
    linked to the one with the lowest ID, so each address produces one edge per account instead of one per pair.
    """
    contacts = profiles.selectExpr(
        "id AS profile_id", "customer_id", "nullif(lower(email), '') AS email"
    )
    accounts = materialize(
        _with_group_min_node(contacts, "customer_id", "profile_id", "node")
    )
    edges = _with_group_min_node(
        accounts.filter("email IS NOT NULL"), "email", "node", "b"
    ).selectExpr("node AS a", "b")
    labelled = lookup_join(
        accounts, label_connected_components(edges), ["node"], "left"
    )
    members = materialize(
        labelled.selectExpr("profile_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("profile_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        members, groups.filter("group_size > 1"), ["component"], "left"
    ).selectExpr(
        "profile_id",
        "coalesce(group_id, profile_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def linked_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group US profiles that are transitively connected by shared customer IDs or email addresses."""
    return link_profiles(Shop(spark, source_dir).us_profiles)
