"""Named queries that run each operator with production settings on a full ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from aerostrata.llm import mixing, packing, quality, secrets, toxicity
from aerostrata.llm.expressions import word_count
from aerostrata.llm.licenses import scan_licenses
from aerostrata.llm.near_duplicates import cluster_near_duplicates
from aerostrata.llm.repeated_spans import remove_repeated_spans
from aerostrata.operators.execution import ensure_parallelism

# The mix samples 1.5 times the corpus word count, using each document at most twice.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
EPOCHS = 1.5
MAX_EPOCHS = 2.0
SEQUENCE_WORDS = (512, 1024, 2048, 4096, 8192)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def held_out() -> Column:
    """Return whether a document is in the one-third split held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the directory's ``labels``, excluding the held-out split."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.train_toxicity(docs, labels.filter(~held_out()))


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan the training mix using the production weights and epochs."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), EPOCHS, MAX_EPOCHS
    )


def pack_by_words(docs: DataFrame) -> DataFrame:
    """Pack documents into the production sequence lengths, measured in words to match the mix."""
    return packing.pack(
        docs, word_count(col("text")), packing.sequence_costs(SEQUENCE_WORDS)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against references fitted on the corpus itself."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, quality.fit_references(docs)).drop(
        "text", "lang"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets. The digest covers only known-pattern matches."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda finding: finding.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter(
        "secrets", lambda finding: finding.kind != secrets.RANDOM_KIND
    )
    return secrets.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in secrets.SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secrets.RANDOM_KIND),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier that has not seen the held-out labels."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(docs, fit_toxicity(docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans from each document and report how much was removed."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document; ``score`` is the highest detection confidence."""

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections.label)), ",")

    all_detections = col("licenses.detections")
    base_detections = F.filter(all_detections, lambda detection: detection.base)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "licenses.n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections.start).alias("first_word"),
        array_max(base_detections.start).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(all_detections).alias("labels"),
        coalesce(array_max(all_detections.confidence), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document."""
    return plan_training_mix(read_documents(spark, data_dir)).report()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and position assigned to each document chunk."""
    return pack_by_words(read_documents(spark, data_dir))
