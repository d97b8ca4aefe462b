"""Location members that are one place: connected groups under matching rules.

Two members are linked when they share (state, fips_code), or share (state, total_population)
and their counties are equal after lower-casing.  Rather than listing linked pairs (a group of
n members has n^2 of them), each member is linked to the smallest one of its rule's group, and
the connected components of those links are the identities, however long the chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyline.operators.components import connected_components


def link_keys(members: DataFrame) -> DataFrame:
    """(location_key, link) rows: one per member and rule, ``link`` naming the rule's group."""
    by_code = members.where(F.col("fips_code").isNotNull()).select(
        "location_key",
        F.concat_ws("\u0001", F.lit("code"), "state", F.col("fips_code").cast("string")).alias("link"),
    )
    by_name = members.where(F.col("total_population").isNotNull() & F.col("county").isNotNull()).select(
        "location_key",
        F.concat_ws(
            "\u0001", F.lit("name"), "state", F.col("total_population").cast("string"), F.lower("county")
        ).alias("link"),
    )
    return by_code.unionByName(by_name).where(F.col("link").isNotNull())


def resolve_identities(members: DataFrame) -> DataFrame:
    """One row per member: location_key, identity_key (smallest key of its group), members."""
    links = link_keys(members)
    least = links.groupBy("link").agg(F.min("location_key").alias("least"))
    edges = links.join(least, "link").select(F.col("location_key").alias("a"), F.col("least").alias("b"))
    groups = connected_components(edges)
    labels = members.join(groups, F.col("location_key") == F.col("node"), "left").select(
        "location_key", F.coalesce("component", "location_key").alias("identity_key")
    )
    sizes = labels.groupBy("identity_key").agg(F.count(F.lit(1)).alias("members"))
    return labels.join(sizes, "identity_key").select("location_key", "identity_key", "members")
