"""Tests that the named corpus queries match reference SQL on the columns expressible in SQL."""

import duckdb
import pyarrow.parquet as pq
import pytest

from aerostrata.llm import queries
from aerostrata.sqltext import load_sql
from tests.llm.support import arrow_documents, make_prose
from tests.support import assert_same_rows

QUERIES_WITH_SQL = {
    "text_measures": queries.document_quality,
    "near_duplicate_classes": queries.near_duplicate_classes,
    "secret_counts": queries.secret_scan,
    "license_phrases": queries.license_scan,
    "source_targets": queries.source_mix,
}
# Synthetic test data; all credentials are fake.
TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One two",
    "one\x0bTWO",
    "É 😀 no break\x1cor\x85here",
    "é 😀 no break\x1cor\x85here",
    "a a a a\nsame #line\r\nsame #line\r\nsame #line\n \n ",
    "MIT-License; émit license, mit licenseé, Apache\n_license GENERAL public  license mit license",
    f"API_KEY': '{'x' * 12} token={'x' * 11} AKIA{'Z' * 13} AKIA{'Z' * 14} {'f' * 15}g{'0' * 16}",
    make_prose("copied", 200),
    make_prose("copied", 200) + " more",
    make_prose("long", 30_000),
]
SOURCES = [None, "web", "Web", "￮", "😀"]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (5 - i, text, None, SOURCES[i % len(SOURCES)]) for i, text in enumerate(TEXTS)
    ]
    pq.write_table(arrow_documents(rows), corpus_dir / "documents.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("statement", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(load_sql(statement)).to_arrow_table()

    assert expected.num_rows > 0
    assert_same_rows(
        QUERIES_WITH_SQL[statement](spark, data_dir).select(expected.column_names),
        expected,
    )
