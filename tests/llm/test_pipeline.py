"""End-to-end pipeline tests on a corpus with injected defects. The insult and credential are fake."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
    split_words,
    with_clashing_columns,
)


def run(spark, data_dir, rows: list[tuple], labels_by_id: dict[int, int]) -> list[list]:
    """Run the pipeline and return the output rows of each stage."""
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = pa.table(
        [list(labels_by_id), list(labels_by_id.values())], ["doc_id", "toxic"]
    )
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(labels.cast(schema), data_dir / "labels.parquet")

    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")

    output_paths = (f"{data_dir}/out/{name}" for name, _ in corpus_pipeline.STAGES)
    return [spark.read.parquet(path).collect() for path in output_paths]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {i: make_prose(i, 60 + i) + " grobnik" * (i % 10 == 0) for i in range(150)}
    texts |= {
        150: texts[1],
        151: texts[2] + " more",
        152: "é password=not-a-real-one here",
    }
    rows = [
        (i, text, "en", f"source {i % 4}") for i, text in texts.items()
    ] + make_edge_case_rows()

    stages = run(spark, tmp_path, rows, {i: int(i % 10 == 0) for i in range(120)})

    non_toxic, deduplicated, masked, mixed, packed = stages
    id_counts = [Counter(row.doc_id for row in stage) for stage in stages]
    assert id_counts[0] == Counter(row[0] for row in rows) - Counter(range(0, 150, 10))
    assert id_counts[1] == id_counts[2] == id_counts[0] - Counter([150, 151, 9005])
    changed = {row[:5] for row in masked} - {row[:5] for row in deduplicated}
    assert changed == {(152, "é [SECRET] here", "en", "source 0", 15)}
    word_counts = Counter()
    for row in mixed:
        word_counts[row.doc_id] += len(split_words(row.text))
    assert (
        id_counts[3].keys() <= id_counts[2].keys() and max(id_counts[3].values()) == 2
    )
    for piece in packed:
        word_counts[piece.doc_id] -= piece.length
    assert set(word_counts.values()) == {0}
    for stage in (non_toxic, deduplicated, masked, mixed):
        assert_extra_columns_preserved(stage)


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], {}) == [[]] * 5
