"""A multi-date bronze-to-gold job that can be interrupted at any point and resumed."""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerostrata.operators.execution import distinct_dates
from aerostrata.plans.gold import STANDARD_RULES, ReportRules, refresh_reports
from aerostrata.plans.lake import Lake
from aerostrata.plans.silver import build_silver
from aerostrata.sources.paths import StoragePath

# A layer name and the batch of dates completed for it.
Step = tuple[str, tuple[date, ...]]


class Ledger:
    """A durable log of the dates a job has completed for each layer."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = StoragePath(spark, path)

    def finished(self, layer: str) -> set[date]:
        """Return the completed dates for a layer."""
        layer_dir = self.root / layer
        entries = ((layer_dir / name).read_text() for name in layer_dir.names())
        return {date.fromisoformat(line) for entry in entries for line in entry.split()}

    def record(self, layer: str, dates: Sequence[date]) -> None:
        """Mark the given dates as fully written for a layer."""
        (self.root / layer).publish_text(
            f"{uuid4().hex}.txt", "\n".join(map(str, dates))
        )


def bronze_to_gold(
    lake: Lake,
    bronze_dfs: Sequence[DataFrame],
    checkpoint_log: Ledger,
    dates_per_step: int = 31,
    rules: ReportRules = STANDARD_RULES,
) -> Iterator[Step]:
    """Build silver and then gold for dates not yet in the checkpoint log, yielding each step.

    Steps run lazily as the caller iterates, so the caller can stop after any step. A step is
    recorded only once fully written; an interrupted step reruns and overwrites its partial output.
    """

    def build_silver_batch(dates: Sequence[date]) -> None:
        build_silver(lake, [df.filter(col("ds").isin(*dates)) for df in bronze_dfs])

    def build_gold_batch(dates: Sequence[date]) -> None:
        refresh_reports(lake, dates, rules)

    all_dates = set(distinct_dates(bronze_dfs[0]))
    for layer, build_batch in (
        ("silver", build_silver_batch),
        ("gold", build_gold_batch),
    ):
        for dates in batched(
            sorted(all_dates - checkpoint_log.finished(layer)), dates_per_step
        ):
            build_batch(dates)
            checkpoint_log.record(layer, dates)
            yield layer, dates
