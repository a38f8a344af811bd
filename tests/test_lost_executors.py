"""Test that row-numbering and iterative jobs return the same results when Spark recomputes their stages."""

import pytest

from tests.compare import assert_query_matches_sql
from tests.interruptions import losing_shuffle_output


@pytest.mark.parametrize(
    "name", ["append_with_ids", "label_corrections", "coupled_areas", "stream_load"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, messy_dir, uncoalesced, name
):
    with losing_shuffle_output(spark):
        assert_query_matches_sql(spark, name, messy_dir)
