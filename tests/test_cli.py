from pathlib import Path

import pytest

from gridlens.catalog import ready_made_queries
from tests.builders import body, series
from tests.compare import collect_sorted


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in ready_made_queries() if f"| `{name}` |" not in query_docs
    ] == []
