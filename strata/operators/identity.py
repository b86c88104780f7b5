"""Member accounts that belong to one person, linked through shared WeChat union ids.

Members and union ids form a bipartite graph with one edge per binding, and its connected
components are the persons. In the order of nodes members come before union ids, then smaller
uids, then websites with NULL first, so a component is named after its smallest member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import TOTAL_TYPE, amount
from strata.operators.components import connected_components


def identity_groups(bindings: DataFrame) -> DataFrame:
    """One row per bound member (non-NULL union id, uid other than 0): its group's smallest
    member and the group's size."""
    bound = bindings.where(F.col("unionid").isNotNull() & (F.col("uid") != 0))
    no_text = F.lit(None).cast("string")
    member = F.struct(
        F.lit(0).alias("kind"), F.col("uid").cast("long").alias("uid"), F.col("website").alias("website"), no_text.alias("unionid")
    )
    person = F.struct(
        F.lit(1).alias("kind"), F.lit(None).cast("long").alias("uid"), no_text.alias("website"), F.col("unionid").alias("unionid")
    )
    found = connected_components(bound.select(member.alias("a"), person.alias("b"))).where(F.col("node.kind") == 0)
    uid = bindings.schema["uid"].dataType
    sizes = found.groupBy(F.col("component").alias("group")).agg(F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes, F.col("component") == F.col("group")).select(
        F.col("node.uid").cast(uid).alias("uid"), F.col("node.website").alias("website"),
        F.col("component.uid").cast(uid).alias("group_uid"), F.col("component.website").alias("group_website"), "group_size",
    )


def person_value(payments: DataFrame, bindings: DataFrame) -> DataFrame:
    """Lifetime payments per person: the members of one identity group together, every other
    member (one without a union id, or with uid 0 or NULL) alone. Named after the smallest member."""
    key = ["uid", "website"]
    paid = payments.select(*key, "time", amount(F.col("paymoney")).alias("amount"), F.lit(1).alias("paid"))
    bound = bindings.select(*key, F.lit(None).alias("time"), F.lit(None).alias("amount"), F.lit(0).alias("paid"))
    members = paid.unionByName(bound).groupBy(*key).agg(
        F.sum("paid").alias("payments"), F.sum("amount").alias("paymoney"), F.min("time").alias("first_day"), F.max("time").alias("last_day")
    )
    groups = identity_groups(bindings).select(F.col("uid").alias("_uid"), F.col("website").alias("_website"), F.struct("group_uid", "group_website").alias("person"))
    # Members outside every group keep their own name; a NULL uid is in none.
    same = (F.col("uid") == F.col("_uid")) & F.col("website").eqNullSafe(F.col("_website"))
    named = members.join(groups, same, "left").withColumn(
        "person", F.coalesce("person", F.struct(F.col("uid").alias("group_uid"), F.col("website").alias("group_website")))
    )
    per_website = named.groupBy("person", "website").agg(
        F.count(F.lit(1)).alias("members"), F.sum("payments").alias("payments"), F.sum("paymoney").alias("paymoney"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    )
    return per_website.groupBy("person").agg(
        F.sum("members").alias("members"), F.count(F.lit(1)).alias("websites"), F.sum("payments").alias("payments"),
        F.sum("paymoney").cast(TOTAL_TYPE).alias("paymoney"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    ).select(
        F.col("person.group_uid").alias("person_uid"), F.col("person.group_website").alias("person_website"),
        "members", "websites", "payments", "paymoney", "first_day", "last_day",
    )
