"""Skew-resistant joins between a large DataFrame and a lookup with few rows per join key.

Spark splits a skewed partition automatically only when both sides of a join read directly from a
shuffle, which is not the case after aggregating on the join key. These joins salt keys explicitly.
They support the join types that keep or filter the left side: inner, left, semi and anti.
"""

import re
from collections.abc import Callable, Sequence
from datetime import date
from math import ceil
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    hour,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from aerostrata.operators.execution import Hour, collect_small
from aerostrata.sources.workspace import checkpoint

NUM_SALT_BUCKETS = 16
BROADCAST_ROWS = 200_000
# Target in-memory rows per task. Spark sizes tasks by compressed bytes, at least 10x smaller.
ROWS_PER_TASK = 500_000
# Approximate hot key threshold: enough rows to make the task that sorts them a straggler.
HOT_ROWS = 50_000
# Maximum number of hot keys to list; enough for every hour of a decade.
LISTED_HOT_KEYS = 100_000

_SAMPLED_PER_HOT_KEY = 50
# The random suffix avoids collisions with input columns.
_SALT_COLUMN = f"salt_{uuid4().hex}"


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] | None = None,
    hot: Column | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join with hot keys salted by a hash of the ``spread`` columns (default: all hashable ones).

    Only lookup rows with hot keys are replicated. Without a ``hot`` predicate, hot keys are
    detected in an extra pass over ``rows``, which should therefore be cheap to read. The salt is
    deterministic per row, so task retries send it to the same partition. Salting also puts a
    shuffle directly below both sides, which lets Spark split any partitions that remain skewed.

    ``hashed`` selects a shuffle hash join: each task holds only its lookup partition and streams
    ``rows`` without sorting. The hash table cannot spill, so it must be known to be small.
    """
    if hot is None:
        # Equal keys of different types hash differently, so the sides would disagree on hot keys.
        key_types_match = (
            rows.select(*join_keys).dtypes == lookup_df.select(*join_keys).dtypes
        )
        hot = is_hot_key(rows, join_keys) if key_types_match else lit(True)
    hashable_cols = (
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    )
    salt = when(
        hot, pmod(xxhash64(*(spread or hashable_cols)), NUM_SALT_BUCKETS).cast("int")
    ).otherwise(0)
    salts = explode(sequence(lit(0), when(hot, NUM_SALT_BUCKETS - 1).otherwise(0)))
    # Spark's size estimates ignore the replication, so use a hint to prevent an auto-broadcast.
    replicated_df = lookup_df.withColumn(_SALT_COLUMN, salts).hint(
        "shuffle_hash" if hashed else "merge"
    )
    return (
        rows.withColumn(_SALT_COLUMN, salt)
        .join(replicated_df, [*join_keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    hot: Column | None = None,
) -> DataFrame:
    """Broadcast a narrow lookup table if it is small, and otherwise use a salted join.

    The lookup is counted unless ``lookup_rows`` is given, so it should be checkpointed or stored.
    """
    size = lookup_df.count() if lookup_rows is None else lookup_rows
    if size <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_join(
        rows,
        lookup_df,
        join_keys,
        how,
        hot=hot,
        hashed=size <= num_partitions * ROWS_PER_TASK,
    )


def estimate_num_partitions(size: int) -> int:
    """Return the number of partitions needed for ``size`` rows so that each fits in memory."""
    return max(ceil(size / ROWS_PER_TASK), 1)


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per key, limiting how much data the ``deduplicate`` callback must shuffle.

    Duplicate keys are detected from the key columns alone. If they are few enough to broadcast,
    only their rows are deduplicated, and the remaining rows, however wide, are not shuffled.
    """
    key_hash = xxhash64(*key).alias("digest")
    duplicate_hashes_df = checkpoint(
        rows.groupBy(key_hash).count().filter("count > 1").select("digest")
    )
    size = duplicate_hashes_df.count()
    # A hash is a tenth as wide as the rows that the broadcast threshold assumes.
    if size > 10 * BROADCAST_ROWS:
        return deduplicate(rows)
    if not size:
        return rows
    unique_df, duplicates_df = (
        rows.select("*", key_hash)
        .join(broadcast(duplicate_hashes_df), "digest", how)
        .drop("digest")
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(deduplicate(duplicates_df))


def find_hot_keys(keys_df: DataFrame) -> list[int]:
    """Return the hashes of up to ``LISTED_HOT_KEYS + 1`` hot keys, estimated from a sample.

    Keys near the threshold may be misclassified, so this must only affect plans, never results.
    """
    fraction = min(_SAMPLED_PER_HOT_KEY / HOT_ROWS, 1.0)
    counts_df = (
        keys_df.sample(fraction, seed=0).groupBy(xxhash64(*keys_df.columns)).count()
    )
    hot = counts_df.filter(col("count") >= HOT_ROWS * fraction)
    return [key for key, _ in hot.take(LISTED_HOT_KEYS + 1)]


def is_hot_key(rows: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a predicate matching the hot keys that need a separate plan.

    It is literal false if there are none, so the optimizer prunes that plan, and literal true if
    there are too many to list.
    """
    hot = find_hot_keys(rows.select(*key_cols))
    if not hot or len(hot) > LISTED_HOT_KEYS:
        return lit(bool(hot))
    # A SQL string sends the whole list to the JVM in one call.
    return expr(
        f"xxhash64(`{'`, `'.join(key_cols)}`) IN ({', '.join(f'{key}L' for key in hot)})"
    )


class Scope:
    """The run, document or other keys that a job processes; the key columns must include ``ds``.

    The keys are materialised lazily and only once, regardless of how many tables they filter.
    """

    def __init__(self, keys_df: DataFrame):
        self.columns = keys_df.columns
        self._keys = keys_df
        self._counts: dict[date | Hour, int] | None = None
        self._lock = Lock()

    @property
    def dates(self) -> list[date]:
        """The distinct dates of the keys, in ascending order."""
        return sorted(
            {
                partition if isinstance(partition, date) else partition[0]
                for partition in self.parts
            }
        )

    @property
    def parts(self) -> list[date | Hour]:
        """The sorted partitions in scope: run start hours, or dates if there is no ``run_at``."""
        return sorted(self._keys_per_part())

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in scope (semi join)."""
        return self._filter(rows, "semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in scope (anti join)."""
        return self._filter(rows, "anti")

    def _keys_per_part(self) -> dict[date | Hour, int]:
        with self._lock:
            if self._counts is None:
                self._keys = checkpoint(self._keys.distinct())
                partition = (
                    struct("ds", hour("run_at")) if "run_at" in self.columns else "ds"
                )
                self._counts = dict(
                    collect_small(self._keys.groupBy(partition).count())
                )
            return self._counts

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        size = sum(self._keys_per_part().values())
        if (
            how == "semi"
            and size > BROADCAST_ROWS
            and {"ds", "run_at"} < set(self.columns)
        ):
            # Large key sets usually span few runs, so filtering by run drops most rows pre-shuffle.
            rows = Scope(self._keys.select("ds", "run_at")).inside(rows)
        keys_df = self._keys if size else self._keys.limit(0)
        return broadcast_or_salted_join(rows, keys_df, self.columns, how, size).select(
            rows.columns
        )
