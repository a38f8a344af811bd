"""Test how response data points are partitioned across tasks when computing revisions."""

import pytest

from gridlens.ingest.changes import query_payload_revisions
from gridlens.operators import sizing
from gridlens.schema import PAYLOADS
from gridlens.sources.folders import read_table
from tests.compare import collect_sorted
from tests.metering import collect_stage_metrics


def test_both_sort_stages_scale_with_input_size_without_changing_results(
    spark, messy_dir, monkeypatch
):
    expected = collect_sorted(query_payload_revisions(spark, str(messy_dir)))
    result = []
    input_bytes = sizing.estimate_size_bytes(
        read_table(spark, str(messy_dir), PAYLOADS)
    )
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_PARTITION", input_bytes // 40, raising=False
    )
    stages = collect_stage_metrics(
        spark,
        lambda: result.extend(
            collect_sorted(query_payload_revisions(spark, str(messy_dir)))
        ),
    )
    assert sum(stage.numCompleteTasks() >= 40 for stage in stages) == 2
    assert result == [pytest.approx(row) for row in expected]
