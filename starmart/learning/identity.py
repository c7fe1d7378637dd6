"""Entity resolution for products listed under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.dedupe import distinct_rows
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize


def identity_groups(listings: DataFrame) -> DataFrame:
    """Return each ``product_id`` with the minimum id and size of its connected component, linking ids by shared name.

    Each id is linked only to the minimum id with the same ``product_name``, so a name shared by n ids produces n edges
    rather than n squared. Blank names produce no edges.
    """
    products = materialize(
        distinct_rows(listings, ["product_id", "product_name"]).dropna(
            subset="product_id"
        )
    )
    shared_names = (
        products.filter(F.trim("product_name") != "")
        .groupBy("product_name")
        .agg(F.min("product_id").alias("lowest_id"), F.count("*").alias("id_count"))
        .filter("id_count > 1")
    )
    edges = (
        lookup_join(products, shared_names, ["product_name"], "inner")
        .select("product_id", "lowest_id")
        .toDF("a", "b")
    )
    members = connected_components(
        distinct_rows(products, ["product_id"]).toDF("node"), edges
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        F.col("node").alias("product_id"), "group_id", "group_size"
    )
