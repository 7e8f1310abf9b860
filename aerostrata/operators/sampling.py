"""Deterministic sampling, independent of row order, file layout and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_DRAWS_PER_CHUNK = 10_000
_RESOLUTION = 2**40


def deterministic_sample(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each row, including each duplicate, independently with probability ``fraction``.

    Identical rows are counted, and each copy is sampled by hashing the row with its copy index.
    Only distinct rows are shuffled, so select the required columns first. Heavily duplicated rows
    are split into chunks to avoid skew.
    """
    copy_count = col("copies")
    chunk_start = col("first_copy")
    chunks = (
        df.groupBy(df.columns)
        .agg(count("*").alias("copies"))
        .withColumn(
            "first_copy", explode(sequence(lit(1), copy_count, lit(_DRAWS_PER_CHUNK)))
        )
        .repartition(*df.columns, "first_copy")
    )
    copy_indices = sequence(
        chunk_start, least(chunk_start + _DRAWS_PER_CHUNK - 1, copy_count)
    )
    hash_bucket = pmod(xxhash64(lit(seed), *df.columns, "copy"), lit(_RESOLUTION))
    sampled_df = chunks.withColumn("copy", explode(copy_indices)).filter(
        hash_bucket < fraction * _RESOLUTION
    )
    return sampled_df.select(df.columns)
