"""Read incoming files as a stream, and replay stored tables through streaming jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from aerostrata.functions.clock import MICROSECOND, period_index
from aerostrata.operators.execution import run_concurrently
from aerostrata.sources.paths import StoragePath
from aerostrata.sources.workspace import new_workspace

# Limits the micro-batch size when processing a backlog after extended downtime.
_BYTES_PER_BATCH = 64 * 2**30


def read_inbox(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", _BYTES_PER_BATCH
    )
    # By default Spark ignores files that are more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(
        inbox, recursiveFileLookup=True
    )


def for_each_batch(
    stream: DataFrame, job_dir: str, on_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an unstarted ``foreachBatch`` writer that checkpoints under ``job_dir``."""
    writer = stream.writeStream.foreachBatch(on_batch)
    return writer.option("checkpointLocation", f"{job_dir}/progress")


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a streaming job from its checkpoint, process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    build_job: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    arrival: str,
    num_splits: int = 3,
) -> None:
    """Replay stored tables in roughly equal splits, restarting the job for each split.

    ``build_job`` is called with one inbox per table. Splits are ordered by the timestamp column
    named by ``arrival``.
    """

    def stage_splits(df: DataFrame) -> StoragePath:
        inbox = StoragePath(df.sparkSession, new_workspace(df.sparkSession, "inbox"))
        arrival_micros = period_index(col(arrival), MICROSECOND)
        percentiles = [index / num_splits for index in range(1, num_splits + 1)]
        bounds = (
            df.agg(percentile_approx(arrival_micros, percentiles, 100)).first()[0] or []
        )
        split_index = sum(
            ((arrival_micros > bound).cast("int") for bound in bounds[:-1]), lit(0)
        )
        run_concurrently(
            *(
                partial(
                    df.filter(split_index == index).write.parquet,
                    f"{inbox.uri}/_held-{index}",
                )
                for index in range(num_splits)
            )
        )
        return inbox

    inboxes = run_concurrently(*(partial(stage_splits, df) for df in tables))
    for index in range(num_splits):
        for inbox in inboxes:
            (inbox / f"_held-{index}").move_to(inbox / f"delivery-{index}")
        run_available_now(build_job(*(inbox.uri for inbox in inboxes)))
