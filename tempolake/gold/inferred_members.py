"""Inferred members: placeholder rows for late-arriving dimension records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, min_by, struct

from tempolake.lake import BatchLog, KeyedTable, Lake
from tempolake.operators.joins import lookup
from tempolake.parallel import run_in_parallel


class InferredMembers:
    """Maintains one row per dimension member, adding placeholders so every fact has a match.

    A placeholder holds only its key and `inferred_load`, the first load that referenced it. The
    member's first source record populates the attributes and sets `resolved_load`.
    """

    def __init__(self, lake: Lake, name: str, key: str, fact_key: str):
        self.key = key
        self.fact_key = fact_key
        self.table = KeyedTable(lake, "gold", name, [key], self._one_per_member)
        self._sightings = BatchLog(lake, "gold", f"{name}_sightings")
        self._waiting = BatchLog(lake, "gold", f"{name}_waiting_facts")

    def apply(self, load_no: int, members: DataFrame, facts: DataFrame) -> None:
        """Apply one load idempotently, processing dimension members before facts."""
        has_key = col(self.key).isNotNull()
        resolved_df = members.filter(has_key).withColumn("resolved_load", lit(load_no))
        known_keys = resolved_df.select(self.key)
        if self._sightings.exists():
            prior_members = self._sightings.before(load_no).filter(
                col("resolved_load").isNotNull()
            )
            known_keys = known_keys.union(prior_members.select(self.key))

        referenced_keys = facts.filter(has_key).select(self.key).distinct()
        missing_keys = referenced_keys.join(
            known_keys.distinct(), self.key, "left_anti"
        )
        inferred_df = missing_keys.withColumn("inferred_load", lit(load_no))
        member_updates = self._sightings.append_batch(
            load_no, resolved_df.unionByName(inferred_df, allowMissingColumns=True)
        )
        placeholder_keys = member_updates.filter(
            col("inferred_load").isNotNull()
        ).select(self.key)
        unmatched_facts = lookup(
            facts.select(self.key, self.fact_key),
            placeholder_keys,
            self.key,
            "left_semi",
        )
        run_in_parallel(
            self.table.spark,
            lambda: self.table.merge(load_no, member_updates),
            lambda: self._waiting.append_batch(load_no, unmatched_facts),
        )

    def placeholders(self) -> DataFrame:
        """Return all inferred members, resolved or not, with their `waiting_facts` count."""
        fact_count = count_distinct(self.fact_key).alias("waiting_facts")
        return self.table.read().join(
            self._waiting.read().groupBy(self.key).agg(fact_count), self.key
        )

    def _one_per_member(self, member_updates: DataFrame) -> DataFrame:
        attributes = [
            name
            for name in member_updates.columns
            if name not in (self.key, "inferred_load")
        ]
        return (
            member_updates.groupBy(self.key)
            .agg(
                min_by(struct(*attributes), "resolved_load").alias("first_row"),
                F.min("inferred_load").alias("inferred_load"),
            )
            .select(self.key, "first_row.*", "inferred_load")
        )
