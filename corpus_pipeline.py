"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory.
All but the last preserve their input columns, including any extra ones. Every stage processes
full texts of any length and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from aerostrata.llm import queries
from aerostrata.llm.near_duplicates import drop_near_duplicates
from aerostrata.llm.secrets import mask_secrets
from aerostrata.llm.toxicity import THRESHOLD
from aerostrata.sources.workspace import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``.

    Null text is scored as empty text. Duplicate rows get the same result, and null ids have no effect.
    """
    return docs.filter(
        queries.fit_toxicity(docs, sf_dir).score(col("text")) < THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Duplicate rows are kept once. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size, preserving document ids.

    A null source is its own group, null text has zero words, and duplicate rows are sampled together.
    """
    return queries.plan_training_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document copy into sequences. Texts with no words get a row but no position."""
    return queries.pack_by_words(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written to ``<output_dir>/<name>`` and read back, so executor loss does not recompute
    earlier stages. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_workspace(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
