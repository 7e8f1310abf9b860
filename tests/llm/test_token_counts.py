"""Tests that scanning token files for separators recovers the exact document boundaries."""

import numpy as np
import pytest

from aerostrata.llm.token_counts import count_tokens, list_token_files

SEPARATOR = 0x0102


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u4", 7), (">u2", 10_000)]
)
def test_round_trip_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    rng = np.random.default_rng(1)
    files = {
        "a b%41+#.bin": ([0, 0, 6, 7, 300, 0, *rng.integers(0, 15, 30).tolist()], 0),
        "deep/open end.bin": ([3], 20),
        "no separator.bin": ([], 14),
        "empty.bin": ([], 0),
    }
    expected = []
    for name, (lengths, tail_length) in files.items():
        tokens = []
        for ordinal, length in enumerate(
            [*lengths, *[tail_length] * (tail_length > 0)]
        ):
            terminated = ordinal < len(lengths)
            expected.append(
                (f"file:{tmp_path}/{name}", ordinal, len(tokens), length, terminated)
            )
            # A read misaligned by one byte would see the separator in two adjacent 0x0201 tokens.
            tokens += [0x0201] * length + [SEPARATOR] * terminated
        (tmp_path / name).parent.mkdir(exist_ok=True)
        np.array(tokens, dtype).tofile(tmp_path / name)

    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR, dtype, block_tokens
    )

    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)


def test_handles_file_list_edge_cases(spark, tmp_path):
    path = tmp_path / "cut.bin"
    path.write_bytes(np.array([5, SEPARATOR], "<u2").tobytes() + b"\x02")
    rows = f"('{path}', 5, 0), ('{path}', 5, 0), (NULL, 4, 0), ('/unknown', NULL, 0)"
    files = spark.sql(f"VALUES {rows}").toDF("path", "length", "separators")

    assert count_tokens(files, SEPARATOR).collect() == [(str(path), 0, 0, 1, True)]
    assert count_tokens(files.limit(0), SEPARATOR).isEmpty()
    with pytest.raises(ValueError, match="must fit"):
        count_tokens(files, 70_000)
