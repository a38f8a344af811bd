"""Test reports against hand-computed expected results."""

from datetime import date

import pytest
from gridlens.plans import publish
from gridlens.schema import PRICES
from tests.builders import RUN_TIME, make_facts, make_df
from tests.compare import collect_sorted

DAY = "2024-06-01"


def prices(spark, *points):
    return make_df(
        spark,
        PRICES,
        [(day, second, "+01:00", "spot", price) for day, second, price in points],
    )


def two_year_facts(spark):
    return make_facts(
        spark, generation=[("2025-01-01", "Eólica", 1234.5), ("2026-01-01", "a|b", 2)]
    )


def test_published_page_lists_latest_year_first(spark, output):
    page = publish.render_published_page(
        publish.refresh_all(two_year_facts(spark), output, RUN_TIME)
    )
    lines = [line for _, line in collect_sorted(page)]
    assert lines[0] == "# Electricity system results as of 2026-11-03 06:30"
    assert len([line for line in lines if line.startswith("## ")]) == 9
    first_row = lines.index("## Annual breakdown") + 4
    assert lines[first_row].startswith(
        "| 2 | 2026 | 0.00 | 2.00 | 0.00 | n/a | n/a | n/a | a\\|b |"
    )
    assert lines[first_row + 1].startswith("| 1 | 2025 | 1,234.50 |")
    assert "| Current top source | a\\|b |" in lines
    assert "| generation | 2 | 0 | 2025-01-01 | 2026-01-01 |" in lines
