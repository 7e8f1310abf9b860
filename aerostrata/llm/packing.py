"""Best-fit packing of documents into training sequences of several permitted lengths."""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from aerostrata.llm.expressions import with_columns_once
from aerostrata.operators.joins import salted_join
from aerostrata.sources.workspace import checkpoint

_PLACEMENT_SCHEMA = (
    "doc_id long, copy long, start long, length long,"
    " sequence_id long, capacity long, filled long, position long"
)
# Duplicates of a row are numbered in blocks of this size to distribute them across tasks.
_COPIES_PER_BLOCK = 1024


def sequence_costs(
    capacities: Sequence[int], overhead: float = 128, attention_parity: float = 32_768
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    The cost includes a fixed ``overhead`` and a quadratic attention term, which equals the linear
    term at a length of ``attention_parity``.
    """
    return {
        size: overhead + size + size * size / attention_parity for size in capacities
    }


def pack(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float],
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack documents of ``length`` tokens into sequences of the sizes in ``costs``.

    Only documents longer than the largest size are split, into full chunks and a remainder. Each
    output row places the chunk at document offset ``start`` at ``position`` in ``sequence_id``,
    and gives that sequence's ``capacity`` and used token count (``filled``). Chunks are
    hash-partitioned into shards of about ``shard_pieces``, which are packed independently; the
    layout does not depend on the input partitioning.

    A null, zero or negative length produces one row of length 0 with no sequence. Rows with the
    same ``doc_id`` (null or not) and length are all packed, numbered by ``copy`` from 0. Ties in
    length are broken by hash. Empty input returns no rows, and no other column is read.
    """
    if not costs or min(costs) < 1 or shard_pieces < 1:
        raise ValueError(
            "Give at least one sequence size; sizes and shards must be positive"
        )
    max_capacity, costs = max(costs), dict(costs)
    size = greatest(length.cast("long"), lit(0)).alias("size")
    sizes = checkpoint(
        docs.groupBy(col("doc_id").cast("long").alias("doc_id"), size).count()
    )
    n_chunks = ceil(col("size") / max_capacity)
    n_shards = math.ceil(
        (sizes.agg(F.sum(n_chunks * col("count"))).first()[0] or 1) / shard_pieces
    )

    copies = _explode_copies(sizes)
    starts = sequence(lit(0), col("size") - 1, lit(max_capacity))
    chunks = (
        copies.filter(col("size") > 0)
        .withColumn("start", explode(starts))
        .withColumn("length", least(col("size") - col("start"), lit(max_capacity)))
        .withColumn("draw", xxhash64("doc_id", "size", "copy", "start"))
        .withColumn("shard", pmod("draw", lit(n_shards)))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, positions, bin_loads, capacities = best_fit(
            ordered["length"].to_pylist(), costs
        )
        placements = {
            name: ordered[name] for name in ("doc_id", "copy", "start", "length")
        }
        placements["sequence_id"] = bins * n_shards + shard["shard"][0].as_py()
        return pa.table(
            placements
            | {
                "capacity": capacities[bins],
                "filled": bin_loads[bins],
                "position": positions,
            }
        )

    empty_docs = copies.filter(col("size") == 0).select(
        "doc_id", "copy", col("size").alias("start"), col("size").alias("length")
    )
    packed = chunks.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    return packed.unionByName(empty_docs, allowMissingColumns=True)


def pack_tokens(
    docs: DataFrame,
    tokens: Column,
    costs: Mapping[int, float],
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack each document's ``tokens`` array using ``pack`` and return one row per sequence.

    Each row has ``sequence_id``, ``capacity`` and unpadded ``tokens``, plus the ordered
    ``doc_ids``, ``starts`` and ``lengths`` of its chunks for building attention masks. The layout
    is computed from lengths alone, so ``tokens`` is evaluated twice: persist it if it is expensive.

    Null and empty arrays are skipped, and long ones span several sequences. Duplicate rows and rows
    with a null or shared id are all packed; rows are identified by a 64-bit hash. Empty input
    returns no rows, and no other column is read.
    """
    token_col = col("own")
    start = col("start")
    max_capacity = max(costs, default=0)
    df = with_columns_once(
        docs.select("doc_id", tokens.alias("tokens")), own=col("tokens")
    )
    df = df.filter(F.size(token_col) > 0).withColumn(
        "digest", xxhash64("doc_id", token_col, F.size(token_col))
    )
    layout = pack(
        df.withColumn("doc_id", col("digest")), F.size(token_col), costs, shard_pieces
    )
    placements = checkpoint(layout.withColumnRenamed("doc_id", "digest"))

    token_chunks = (
        df.withColumn(
            "start", explode(sequence(lit(0), F.size(token_col) - 1, lit(max_capacity)))
        )
        .withColumn("own", F.slice(token_col, start + 1, max_capacity))
        .select("digest", start.cast("long").alias("start"), "doc_id", token_col)
        .dropDuplicates(["digest", "start"])
    )
    chunk = struct("position", "doc_id", "start", "length", token_col)
    return (
        salted_join(placements, token_chunks, ["digest", "start"])
        .groupBy("sequence_id", "capacity")
        .agg(sort_array(collect_list(chunk)).alias("pieces"))
        .select(
            "sequence_id",
            "capacity",
            flatten("pieces.own").alias("tokens"),
            *(
                col("pieces")[name].alias(f"{name}s")
                for name in ("doc_id", "start", "length")
            ),
        )
    )


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Pack items in order, returning each item's bin and position and each bin's load and capacity.

    Each item goes into the open bin where it leaves the least free space. If none fits, a new bin
    is opened with the size that has the lowest cost per token, given how many tokens remain.
    Finally, each bin shrinks to the cheapest size that holds its contents.
    """

    def choose_capacity(min_size: int, expected_tokens: int) -> int:
        eligible_sizes = (size for size in costs if size >= min_size)
        return min(
            eligible_sizes,
            key=lambda size: (costs[size] / min(size, expected_tokens), size),
        )

    bins = []
    positions = []
    bin_loads = []
    open_bins = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_index = bisect_left(open_bins, (length, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = choose_capacity(length, remaining_tokens)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        positions.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [choose_capacity(load, load) for load in bin_loads]
    return tuple(
        np.array(column, np.int64)
        for column in (bins, positions, bin_loads, capacities)
    )


def _explode_copies(sizes: DataFrame) -> DataFrame:
    block_start = col("first")
    last_copy = col("count") - 1
    blocks = sizes.withColumn(
        "first", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_BLOCK)))
    )
    copy_indices = sequence(
        block_start, least(block_start + _COPIES_PER_BLOCK - 1, last_copy)
    )
    repartitioned = blocks.repartition("doc_id", "size", "first")
    return repartitioned.select("doc_id", "size", explode(copy_indices).alias("copy"))
