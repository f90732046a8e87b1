"""Identity resolution for customers with duplicate registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    length,
    regexp_replace,
    trim,
    when,
)

from loadwright.functions.text import ascii_lower
from loadwright.jobs.customers.versions import read_customers
from loadwright.operators.graph.components import connected_components
from loadwright.operators.graph.model import Graph
from loadwright.operators.skew import lookup_join

MIN_PHONE_DIGITS = 7
EXTENSION_OR_NON_DIGIT = r"(?s)[xX].*|[^0-9]"


def extract_contact_keys(customers_df: DataFrame) -> DataFrame:
    """Return one row per valid `contact` key: a lowercased email, or phone digits without the extension."""
    email = ascii_lower(trim("email"))
    phone = regexp_replace("phone_number", EXTENSION_OR_NON_DIGIT, "")
    contact_keys = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    return customers_df.select(
        "customer_id", explode(contact_keys).alias("contact")
    ).dropna()


def build_identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Cluster customer IDs that are transitively linked by shared contact keys, including historical ones.

    IDs that share a contact key are linked to the minimum ID rather than pairwise, so a placeholder
    email used by n customers produces O(n) edges instead of O(n^2).
    """
    contacts_df = extract_contact_keys(customers_df)
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(F.min("customer_id").alias("dst"), F.max("customer_id").alias("greatest"))
        .where("dst != greatest")
    )
    edges_df = (
        lookup_join(contacts_df, shared_contacts_df, ["contact"])
        .selectExpr("customer_id AS src", "dst")
        .where("src != dst")
    )
    graph = Graph.build(
        customers_df.select("customer_id").dropna().distinct(),
        "customer_id",
        edges_df.distinct(),
    )
    clusters_df = graph.describe_groups(
        connected_components(graph.edges),
        F.min("customer_id").alias("least_id"),
        count("*").alias("size"),
    )
    return graph.nodes.join(clusters_df, "node", "left").selectExpr(
        "customer_id",
        "coalesce(least_id, customer_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customer IDs that belong to the same person, based on shared emails or phone numbers."""
    return build_identity_clusters(read_customers(spark, source_dir))
