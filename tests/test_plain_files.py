"""Tests for writing individual files from Spark tasks. All file contents are synthetic."""

from pyspark.sql.functions import expr, format_string, repeat

from aerostrata.sources.json_folder import write_json_folder
from aerostrata.sources.plain_files import write_files
from tests.support import make_response, table


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    content = repeat(format_string("%05d", "id"), 20_000).alias("content")
    files_df = spark.range(400, numPartitions=1).select(
        expr("string(id) AS path"), content
    )
    size_log_path = tmp_path / "batch sizes"
    root = tmp_path / "files"
    original_map_in_arrow = type(files_df).mapInArrow

    def log_batch_size(batch):
        with size_log_path.open("a") as log:
            print(batch.nbytes, file=log)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(log_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", spy_map_in_arrow)

    assert write_files(files_df, str(root)) == 400
    assert all((root / str(i)).read_text() == f"{i:05}" * 20_000 for i in range(400))
    assert max(map(int, size_log_path.read_text().split())) < 6_000_000


def test_file_names_are_escaped_without_python_udf(
    spark, tmp_path, monkeypatch, capsys
):
    documents_df = table(
        spark, "feed_responses", [make_response(1, "{}", city="_Alba/Brod")]
    )
    original_map_in_arrow = type(documents_df).mapInArrow

    def explain_and_map(df, func, schema):
        df.explain()
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(documents_df), "mapInArrow", explain_and_map)

    assert write_json_folder(documents_df, str(tmp_path)) == 1
    assert (
        tmp_path / "2025-03-29/weather_data/%5FAlba%2FBrod.json"
    ).read_text() == "{}"
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "EvalPython" not in plan


def test_write_files_preserves_content_of_any_length(spark, tmp_path):
    contents = {
        f"{length}.txt": "x" * length
        for length in (0, 1, 511, 512, 513, 1023, 1024, 1025, 2048)
    }
    contents["nested/wide.txt"] = "€ž\x00\r\n" * 1001 + "€" * 1000
    rows = [row for row in contents.items() for _ in range(2)]
    files_df = spark.createDataFrame(rows, "path string, content string").coalesce(1)

    assert write_files(files_df, str(tmp_path)) == len(rows)
    assert {
        path: (tmp_path / path).read_bytes().decode() for path in contents
    } == contents
