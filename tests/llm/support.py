"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
FUNCTION_WORDS = {
    "en": "the the the of of and to a in is that".split(),
    "de": "der der der die die und den von zu das für".split(),
}
# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = """
    tokens windows chars rare nearest n_words kept size draw origin quota count salt key lost
    cleaned removed_words score predicted secrets licenses set_id shingles leads start length col
    carried0
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(
    seed: object, n_words: int, lang: str = "en", sentence_words: int = 9
) -> str:
    """Generate sentences of synthetic words mixed with the function words of ``lang``."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ren tu sha vé ol dri pan est ur".split()
    words = [
        (
            rng.choice(FUNCTION_WORDS[lang])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    starts = range(0, n_words, sentence_words)
    return " ".join(
        " ".join(words[i : i + sentence_words]).capitalize() + "." for i in starts
    )


def arrow_documents(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_documents(rows)).repartition(2)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, unusual whitespace and a duplicate."""
    return [
        (9001, None, None, None),
        (9002, "", "en", None),
        (9003, " \t\r\n\x0b\x0c", None, "web"),
        (9004, "Ünï 😀 no break line\x0bend", "xx", "😀"),
        (None, make_prose("nameless", 70), "en", "web"),
        (9005, make_prose("twice", 90), "en", "web"),
        (9005, make_prose("twice", 90), "en", "web"),
        (9006, make_prose("long", 60_000), "en", "books"),
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add extra columns with conflicting or dotted names and an unhashable map type."""
    map_col = create_map(lit("own"), lit(1))
    return docs.select(
        "*", *(map_col.alias(name) for name in [*CLASHING_COLUMNS, "with.dot"])
    )


def assert_extra_columns_preserved(rows: list, *overwritten_cols: str) -> None:
    preserved_cols = {*CLASHING_COLUMNS, "with.dot"} - set(overwritten_cols)
    assert rows and all(
        row[name] == {"own": 1} for row in rows for name in preserved_cols
    )
    assert len(set(rows[0].__fields__)) == len(rows[0])
