"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Implements the NB-weighted linear model of Wang and Manning (ACL 2012). Features are binary n-gram
indicators over lowercased words and their boundaries, so they tolerate inflection and misspelling.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    log,
    when,
    xxhash64,
)

from aerostrata.llm import arrays
from aerostrata.sources.workspace import checkpoint

THRESHOLD = 0.7

_SPACE = ord(" ")
# Treat non-alphanumeric ASCII characters as word separators.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)
# The 64-bit multiplier of Knuth's linear congruential generator.
_MULTIPLIER = 6364136223846793005
_FILTER_BITS = 20
# A task aggregates about this many n-grams per length before flushing them in small batches.
_TALLIED_GRAMS = 1 << 18
_NGRAMS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash. Feature selection
    keeps the top ``max_features`` n-grams with a G statistic of at least ``min_evidence``; the rest
    would only add noise that grows with text length. The two limits also bound the size of the
    in-memory feature matrix used to fit the weights.
    """

    max_examples: int = 20_000
    max_features: int = 8192
    shortest: int = 4
    longest: int = 9
    min_evidence: float = 10.83
    smoothing: float = 1.0
    penalty: float = 4.0


STANDARD_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hashes of the selected n-grams, their log-count ratios and weights."""

    shortest: int
    longest: int
    grams: list[int]
    ratios: list[float]
    weights: list[float]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic, assuming balanced classes."""
        return arrays.make_text_udf(self._scores, "double")(text)

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Deserialize a model written by ``to_json``."""
        return cls(**json.loads(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        grams = np.array(self.grams, np.int64)
        features, offsets = _extract_features(texts, grams, self.shortest, self.longest)
        contributions = np.multiply(self.ratios, self.weights)[features]
        sums = np.bincount(
            arrays.offsets_to_row_indices(offsets), contributions, len(texts)
        )
        return pa.array(_logistic(self.bias + sums))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = STANDARD_TRAINING_CONFIG,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Labels with a null id or any other value are ignored, and conflicting labels resolve to toxic.
    Null text is treated as empty, and long texts are not truncated. Examples are deduplicated by
    text and label. If either class has no examples, the model scores every text 0.5. Features are
    derived from the text only.
    """
    examples = _select_training_examples(docs, labels, config.max_examples)
    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    ngram_range = {"shortest": config.shortest, "longest": config.longest}
    if not n_toxic or not n_clean:
        return ToxicityModel(**ngram_range, grams=[], ratios=[], weights=[], bias=0.0)

    counts = (
        examples.mapInArrow(
            partial(_count_ngrams_by_label, **ngram_range),
            "gram long, toxic int, clean int",
        )
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("evidence", _g_statistic(n_toxic, n_clean))
        .filter(col("evidence") >= config.min_evidence)
    )
    selected = counts.orderBy(desc("evidence"), "gram").limit(config.max_features)
    grams, toxic_counts, clean_counts, _ = (
        c.to_numpy() for c in selected.toArrow().sort_by("gram").columns
    )
    prior = config.smoothing * 2 / (n_toxic + n_clean)
    ratios = np.log((toxic_counts / n_toxic + prior) / (clean_counts / n_clean + prior))

    def featurize(texts: pa.Array) -> pa.Array:
        indices, offsets = _extract_features(texts, grams, **ngram_range)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), indices.astype(np.int32)
        )

    features = arrays.make_text_udf(featurize, "array<int>")("text").alias("features")
    table = examples.select(
        xxhash64("text", "toxic").alias("order"), "toxic", features
    ).toArrow()
    *weights, bias = _fit_weights(
        table.sort_by("order"), ratios, config.penalty
    ).tolist()
    return ToxicityModel(
        **ngram_range,
        grams=grams.tolist(),
        ratios=ratios.tolist(),
        weights=weights,
        bias=bias,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label: 1 if ``score >= threshold``, else 0.

    Null or empty text is scored as having no features, and long texts are not truncated. Rows are
    scored independently on their text, so duplicate rows and null ids pass through and empty input
    stays empty. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    label = col("toxic").cast("int")
    valid_labels = labels.filter(isnotnull("doc_id") & label.isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg((F.max(label) == 1).alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id").select("text", "toxic")
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return checkpoint(labelled.distinct().repartition(n_partitions, "text"))


def _hash_ngrams(
    texts: pa.Array, shortest: int, longest: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each n-gram length, yield per-position hashes, a validity mask and the text offsets."""
    decoded = [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]
    lowered = pc.utf8_lower(pa.array(decoded, pa.large_string()))
    offsets = arrays.counts_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)
    joined = b" ".join(
        [b"", *lowered.cast(pa.large_binary()).to_pylist(), b" " * longest]
    )
    code_points = np.frombuffer(
        joined.translate(_NORMALIZATION_TABLE).decode().encode("utf-32-le"), "<u4"
    )
    code_points, is_word_char, n = (
        code_points.astype(np.uint64),
        code_points != _SPACE,
        offsets[-1],
    )
    hashes = np.zeros(n, np.uint64)
    is_valid = np.ones(n, bool)
    for i in range(longest):
        hashes += code_points[i : i + n]
        hashes *= _MULTIPLIER
        if i > 1:
            is_valid &= is_word_char[i - 1 : i - 1 + n]
        if i + 1 >= shortest:
            yield hashes, is_valid, offsets


def _count_ngrams_by_label(
    batches: Iterator[pa.RecordBatch], shortest: int, longest: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram document frequencies for the toxic and clean texts in each batch."""
    for batch in batches:
        for toxic in (True, False):
            texts = batch["text"].filter(pc.equal(batch["toxic"], toxic))
            for grams, n in _iter_document_frequencies(texts, shortest, longest):
                counts = pa.table(
                    {"gram": grams, "toxic": n * toxic, "clean": n * (not toxic)}
                )
                yield from counts.to_batches(_NGRAMS_PER_BATCH)


def _iter_document_frequencies(
    texts: pa.Array, shortest: int, longest: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded chunks of n-grams and partial counts that sum to their document frequencies."""
    buffers = {}
    empty = (np.empty(0, np.int64), np.empty(0, np.int32))
    for batch_slice in arrays.iter_batch_slices(texts):
        hashes_by_length = enumerate(
            _hash_ngrams(texts[batch_slice], shortest, longest), shortest
        )
        for length, (hashes, is_valid, offsets) in hashes_by_length:
            grams, _ = arrays.distinct_rows(*arrays.keep(hashes, offsets, is_valid))
            buffers[length] = _merge_ngram_counts(
                *buffers.get(length, empty), grams.view(np.int64)
            )
            if len(buffers[length][0]) >= _TALLIED_GRAMS:
                yield buffers.pop(length)
    yield from buffers.values()


def _merge_ngram_counts(
    grams: np.ndarray, counts: np.ndarray, incoming: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge ``incoming`` n-gram occurrences into the sorted ``grams`` and their ``counts``."""
    incoming, n = np.unique(incoming, return_counts=True)
    indices = np.searchsorted(grams, incoming)
    is_new = indices == np.searchsorted(grams, incoming, "right")
    counts[indices[~is_new]] += n[~is_new]
    return np.insert(grams, indices[is_new], incoming[is_new]), np.insert(
        counts, indices[is_new], n[is_new]
    )


def _g_statistic(toxic: int, clean: int) -> Column:
    """Return the likelihood-ratio (G-test) statistic for n-gram presence versus the label."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count)).otherwise(0.0) for count in counts
        )

    a, b = col("toxic"), col("clean")
    joint_term = sum_xlogx(a, b, toxic - a, clean - b, lit(toxic + clean))
    return 2 * (
        joint_term - sum_xlogx(a + b, toxic + clean - a - b, lit(toxic), lit(clean))
    )


def _extract_features(
    texts: pa.Array, grams: np.ndarray, shortest: int, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-grams as indices into the sorted ``grams``, with CSR row offsets."""
    shift = 64 - _FILTER_BITS
    # Filtering on the hash prefix rules out nearly all positions before the binary search.
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[grams.view(np.uint64) >> shift] = True
    stride, flat_indices = max(len(grams), 1), []
    for hashes, is_valid, offsets in _hash_ngrams(texts, shortest, longest):
        positions = np.flatnonzero(
            prefix_filter.take((hashes >> shift).view(np.int64)) & is_valid
        )
        candidates = hashes[positions].view(np.int64)
        gram_indices = np.minimum(np.searchsorted(grams, candidates), len(grams) - 1)
        in_vocabulary = grams[gram_indices] == candidates
        rows = np.searchsorted(offsets, positions[in_vocabulary], "right") - 1
        flat_indices.append(rows * stride + gram_indices[in_vocabulary])
    rows, features = np.divmod(np.unique(np.concatenate(flat_indices)), stride)
    return features, np.searchsorted(rows, np.arange(len(texts) + 1))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_weights(examples: pa.Table, ratios: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a class-balanced ridge logistic regression and return the weights followed by the bias.

    Uses Newton-CG, which needs only matrix-vector products with the sparse feature matrix.
    """
    lists = examples["features"].combine_chunks()
    features = lists.flatten().to_numpy().astype(np.intp)
    lengths = lists.value_lengths().to_numpy()
    nonempty_rows = np.flatnonzero(lengths)
    starts = arrays.counts_to_offsets(lengths)[nonempty_rows]
    toxic = examples["toxic"].to_numpy()
    sample_weights = 0.5 / np.where(toxic, toxic.mean(), 1 - toxic.mean())
    ridge = np.append(np.full(len(ratios), penalty), 1e-6)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        logits = np.full(len(toxic), weights[-1])
        logits[nonempty_rows] += np.add.reduceat(
            (weights[:-1] * ratios).take(features), starts
        )
        return logits

    def transpose_dot(vector: np.ndarray) -> np.ndarray:
        sums = np.bincount(features, np.repeat(vector, lengths), len(ratios))
        return np.append(sums * ratios, vector.sum())

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, np.where(toxic, -1, 1) * compute_logits(weights))
        return sample_weights @ log_loss + ridge @ weights**2 / 2

    def solve_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        step = np.zeros_like(gradient)
        residual = -gradient
        direction = -gradient
        while (squared_norm := residual @ residual) > 1e-3 * (gradient @ gradient):
            hessian_dot = (
                transpose_dot(curvature * compute_logits(direction)) + ridge * direction
            )
            step_size = squared_norm / (direction @ hessian_dot)
            step = step + step_size * direction
            residual = residual - step_size * hessian_dot
            direction = residual + residual @ residual / squared_norm * direction
        return step

    weights = np.zeros(len(ridge))
    while True:
        probabilities = _logistic(compute_logits(weights))
        prev_loss = compute_loss(weights)
        gradient = (
            transpose_dot(sample_weights * (probabilities - toxic)) + ridge * weights
        )
        step = solve_newton_step(
            gradient, sample_weights * probabilities * (1 - probabilities)
        )
        while (new_loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss <= 1e-7 * prev_loss:
            return weights
