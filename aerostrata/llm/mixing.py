"""Mix sources to target weights using capped water-filling. Everything runs in the JVM."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from aerostrata.llm.expressions import carried, restore_columns, word_count
from aerostrata.operators.joins import broadcast_or_salted_join
from aerostrata.operators.ranks import running_total
from aerostrata.sources.workspace import checkpoint


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan with per-document ``sizes`` and per-source ``quotas``."""

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each row's ``size``, ``source_size``, ``target``, words ``taken`` and ``repeats``."""
        repeats = _repeat_count(col("draw"), col("quota"))
        return broadcast_or_salted_join(self.sizes, self.quotas, ["origin"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (repeats * col("size")).alias("taken"),
            "origin.source",
            repeats.alias("repeats"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Replicate each row by its planned repeat count, preserving all columns."""
        keyed_docs = docs.select(
            *carried(docs), _null_safe_source_key(), _sampling_hash(self.seed)
        )
        repeats = _repeat_count(col("draw"), col("quota")).cast("int")
        docs_with_quotas = broadcast_or_salted_join(
            keyed_docs, self.quotas.select("origin", "quota"), ["origin"]
        )
        return restore_columns(
            docs_with_quotas.select("*", explode(array_repeat(lit(0), repeats))), docs
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of ``epochs`` times the corpus word count across sources by weight.

    ``weights`` has ``source`` and ``weight`` columns. Each source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. If all
    sources are capped, the mix is smaller than requested. Every document is included once per full
    epoch of its source. For the remaining partial epoch, whole documents are sampled in an order
    determined by the seed until the source is within half a document of its target.

    Null is treated as a regular source. Sources with no positive weight or no words get no
    allocation, and multiple weights for a source are summed. Null or empty text has size 0, and
    long texts are never truncated. Rows with the same ``doc_id`` (including null) and text are
    counted separately but sampled together. Empty input gives an empty mix. Only ``doc_id``,
    ``text`` and ``source`` are read.
    """
    if epochs < 0 or max_epochs <= 0:
        raise ValueError("epochs must not be negative, and max_epochs must be positive")
    sizes = checkpoint(
        docs.select(
            "doc_id",
            _null_safe_source_key(),
            word_count(col("text")).alias("size"),
            _sampling_hash(seed),
        )
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    source_size = col("source_size")
    words_per_weight = _solve_words_per_weight(sources, epochs, max_epochs)
    target = least(
        words_per_weight * col("weight"), max_epochs * source_size.cast("double")
    )
    targets = sources.select(
        "origin",
        source_size,
        when(col("weight") > 0, target).otherwise(0.0).alias("target"),
    ).withColumn("whole", coalesce(floor(try_divide("target", source_size)), lit(0)))
    quotas = targets.join(
        _compute_sampling_cutoffs(sizes, targets), "origin", "left"
    ).select(
        "origin", source_size, "target", struct("whole", "last_draw").alias("quota")
    )
    return MixPlan(sizes, checkpoint(quotas), seed)


def assign_cyclic_weights(docs: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign weights from ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    sortable_sources = sources.select(
        "source", isnull("source").alias("unnamed"), lit(1).alias("one")
    )
    weight = lit(list(pattern))[(col("below") % len(pattern)).cast("int")]
    ranked = running_total(sortable_sources, [], ["unnamed", "source"], "one")
    return ranked.select("source", weight.alias("weight"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _repeat_count(sampling_hash: Column, quota: Column) -> Column:
    return quota.whole + when(sampling_hash <= quota.last_draw, 1).otherwise(0)


def _solve_words_per_weight(
    sources: DataFrame, epochs: float, max_epochs: float
) -> float:
    """Solve for the number of words allocated per unit of weight to uncapped sources.

    Each iteration caps the sources that reach their limit and redistributes the remaining budget.
    The value never decreases, and has converged when an iteration caps no additional sources.
    """
    weight = col("weight")
    cap = max_epochs * col("source_size").cast("double")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (epochs * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the highest sampling hash included in each source's partial epoch."""
    remaining_words = (col("target") - col("whole") * col("source_size")).alias("left")
    remainders = targets.select("origin", remaining_words).filter(col("left") > 0)
    sizes_by_hash = sizes.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    candidates = broadcast_or_salted_join(
        running_total(sizes_by_hash, ["origin"], ["draw"], "size"),
        remainders,
        ["origin"],
    )
    sampled = candidates.filter(col("below") + col("size") / 2 <= col("left"))
    return sampled.groupBy("origin").agg(F.max("draw").alias("last_draw"))
