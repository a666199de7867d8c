"""Parquet tables that support upserts by key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct

from fleetgauge.scratch import staged
from fleetgauge.session import cached
from fleetgauge.sources.storage import (
    exists,
    move,
    partition_writer,
    read_parquet,
    touch,
)

_BUCKETS = 4


def hash_bucket(key: str) -> Column:
    """Return a hash-based `bucket` partition column for keys without a date component."""
    return pmod(F.hash(key), _BUCKETS).alias("bucket")


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per key. Updates rewrite only the affected partitions.

    A partition is rebuilt from its existing rows, so a crash mid-write would lose them. The new
    data is therefore staged next to the table first, and an interrupted rewrite is recovered from
    the staging directory before the next update.

    Attributes:
        schema: The full schema as a DDL string.
        keys: The primary key columns, compared with null-safe equality.
        partition: A low-cardinality, non-null partition column derived from the keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    partition: str

    def read(self) -> DataFrame:
        """Read the whole table."""
        return read_parquet(self.spark, self.path, self.schema)

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert new keys and overwrite existing ones. `changes_df` must have one row per key."""

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            join_conditions = [
                col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in self.keys
            ]
            unchanged_df = existing_df.alias("old").join(
                changes_df.alias("new"), join_conditions, "anti"
            )
            return unchanged_df.unionByName(changes_df).hint(
                "rebalance", self.partition
            )

        with cached(changes_df):
            self.rewrite(changes_df, merge_changes)

    def rewrite(
        self, changes_df: DataFrame, update: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions in `changes_df` by applying `update` to their existing rows."""
        self.recover()
        affected_partitions = [
            row[0] for row in changes_df.select(self.partition).distinct().collect()
        ]
        if not affected_partitions:
            return
        updated_df = update(
            self.read().filter(col(self.partition).isin(affected_partitions))
        )
        if not exists(self.spark, self.path):
            self._overwrite_partitions(updated_df)
            return
        updated_df.write.mode("overwrite").parquet(self._staged)
        touch(self.spark, self._ready)
        self.recover()

    def recover(self) -> None:
        """Apply a fully staged update to the table, unless it has already been applied."""
        if exists(self.spark, self._ready):
            self._overwrite_partitions(
                read_parquet(self.spark, self._staged, self.schema)
            )
            move(self.spark, self._ready, f"{self._staged}/_APPLIED")

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        partition_writer(rows, self.partition).parquet(self.path)

    @property
    def _staged(self) -> str:
        return f"{self.path}.staged"

    @property
    def _ready(self) -> str:
        """The path of the marker file for an update that is fully staged but not fully applied."""
        return f"{self._staged}/_READY"


@dataclass(frozen=True)
class JournaledTable:
    """A merge-on-read keyed table for frequent small upserts that write only the changed rows.

    Each micro-batch is written to one of the journal's `slots`, which are merged with the base
    table on read. The journal is compacted into the base table only when a slot must be reused.

    Attributes:
        base: The base table. Its schema ends with `batch bigint`, the last batch to update the row.
    """

    base: KeyedTable
    slots: int = 32

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._latest(self.base.read().unionByName(self._journal())).drop("batch")

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key. `changes_df` may be derived from the table itself."""
        spark = self.base.spark
        slot_path = self._slot(batch_id % self.slots)
        with staged(
            changes_df.withColumn("batch", lit(batch_id).cast("long")), "changes"
        ) as rows:
            if exists(spark, slot_path) and not exists(spark, f"{slot_path}/_MERGED"):
                self._merge_journal()
            rows.write.mode("overwrite").parquet(slot_path)

    def _merge_journal(self) -> None:
        journal_df = self._journal()
        self.base.rewrite(
            journal_df, lambda base_df: self._latest(base_df.unionByName(journal_df))
        )
        for slot_path in map(self._slot, range(self.slots)):
            if exists(self.base.spark, slot_path):
                touch(self.base.spark, f"{slot_path}/_MERGED")

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest = max_by(struct(*rows.columns), "batch").alias("latest")
        return rows.groupBy(*self.base.keys).agg(latest).select("latest.*")

    def _journal(self) -> DataFrame:
        return read_parquet(
            self.base.spark, f"{self.base.path}.journal", self.base.schema
        )

    def _slot(self, index: int) -> str:
        return f"{self.base.path}.journal/slot={index}"
