"""Identity resolution for linked user accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tempolake.functions.text import is_valid_email, normalize_email
from tempolake.operators.graph import connected_components
from tempolake.operators.joins import lookup
from tempolake.scratch import materialize


def group_linked_accounts(contacts: DataFrame) -> DataFrame:
    """Group users who share an email address, directly or transitively.

    Each user gets an edge only to the lowest user id with the same address. The edge count is
    therefore linear rather than quadratic, even when millions of accounts share an address.
    """
    contacts = contacts.filter(col("user_id").isNotNull())
    user_emails = contacts.select(
        col("user_id").alias("source"), normalize_email("email").alias("address")
    )
    user_emails = materialize(user_emails.filter(is_valid_email("address")))
    min_user_ids = user_emails.groupBy("address").agg(F.min("source").alias("target"))
    members = connected_components(lookup(user_emails, min_user_ids, "address"))
    members = members.toDF("user_id", "group_id")
    # `members` excludes each component's root (its lowest user id).
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    linked_users = lookup(members, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("user_id", col("group_id"))
    )
    return (
        contacts.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
        .fillna({"group_size": 1})
    )
