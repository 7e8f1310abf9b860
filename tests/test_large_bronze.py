"""Test that bronze jobs too large to checkpoint decoded documents match small jobs' output."""

import pytest

from aerostrata.feeds import WEATHER
from aerostrata.plans import bronze
from aerostrata.plans.lake import Lake
from aerostrata.sources.tables import read_table
from tests.support import assert_same_rows, make_document, make_response, table, values


@pytest.mark.parametrize("arranged", [False, True])
def test_rows_and_quarantine_match_small_job(
    spark, lake, tmp_path, awkward, monkeypatch, arranged
):
    responses_df = read_table(spark, awkward, "feed_responses")
    large_lake = Lake.under(spark, str(tmp_path / "large"))

    bronze.build_bronze(lake, WEATHER, responses_df)
    monkeypatch.setattr(bronze, "CHECKPOINTED_RESPONSES", 0)
    bronze.build_bronze(large_lake, WEATHER, responses_df, arranged=arranged)

    for get_table in (Lake.bronze, Lake.bronze_quarantine):
        expected = get_table(lake, WEATHER).read().toArrow()
        assert expected.num_rows > 0
        assert_same_rows(get_table(large_lake, WEATHER).read(), expected)


def test_retries_move_documents_into_and_out_of_quarantine(spark, lake, monkeypatch):
    def spy_decode_documents(
        responses_df, feed, original_decode=bronze.decode_documents
    ):
        decoded_ids.append(values(responses_df, "response_id"))
        return original_decode(responses_df, feed)

    decoded_ids = []
    monkeypatch.setattr(bronze, "CHECKPOINTED_RESPONSES", 0)
    monkeypatch.setattr(bronze, "decode_documents", spy_decode_documents)
    # The truncated JSON bodies are synthetic.
    initial = [make_response(1, make_document()), make_response(2, "{", city="Bela")]
    retries = [make_response(3, "{"), make_response(4, make_document(), city="Bela")]

    for responses in (initial, initial + retries):
        bronze.build_bronze(lake, WEATHER, table(spark, "feed_responses", responses))

    assert values(lake.bronze(WEATHER).read(), "city_name") == ["Bela", "Bela"]
    assert values(lake.bronze_quarantine(WEATHER).read(), "response_id") == [3]
    assert decoded_ids == [[2], [3]]
