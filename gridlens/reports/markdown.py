"""Renders published results as one Markdown page."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gridlens.functions.expressions import literal, literals
from gridlens.operators.stacking import union_all

_MISSING = "n/a"


def _format_heading(name: str) -> str:
    return name.replace("_", " ").capitalize()


def _format_cell(column: str, dtype: str) -> str:
    """Format a value as text: amounts get two decimals and thousands separators, labels are escaped for tables."""
    quoted_column = f"`{column}`"
    if dtype == "double" or dtype.startswith("decimal"):
        text_expr = f"format_number({quoted_column}, 2)"
    elif dtype == "bigint":
        text_expr = f"format_number({quoted_column}, 0)"
    else:
        text_expr = rf"replace(regexp_replace(CAST({quoted_column} AS STRING), r'\R', ' '), '|', r'\|')"
    return f"coalesce({text_expr}, '{_MISSING}')"


def _format_row(cells: list[str]) -> str:
    return f"concat('| ', concat_ws(' | ', {', '.join(cells)}), ' |')"


def _render_section(section_number: int, name: str, df: DataFrame) -> DataFrame:
    """Render a report as a table, newest first if yearly. A single row of metrics is unpivoted into name/value rows."""
    cells = {
        _format_heading(column): _format_cell(column, dtype)
        for column, dtype in df.dtypes
    }
    if "id" in df.columns or "table_name" in df.columns:
        sort_key = "-id" if "year" in df.columns else df.columns[0]
        headings = list(cells)
        body_df = df.selectExpr(
            f"row_number() OVER (ORDER BY {sort_key}) AS n",
            f"{_format_row(list(cells.values()))} AS line",
        )
    else:
        headings = ["Figure", "Value"]
        lines = ", ".join(
            _format_row([literal(heading), cell]) for heading, cell in cells.items()
        )
        body_df = df.selectExpr(f"posexplode(array({lines})) AS (n, line)")
    header_lines = [
        "",
        f"## {_format_heading(name)}",
        "",
        f"| {' | '.join(headings)} |",
        "|" + " --- |" * len(headings),
    ]
    header_df = df.sparkSession.sql(
        f"SELECT pos - {len(header_lines)} AS n, col AS line FROM posexplode(array({literals(header_lines)}))"
    )
    return header_df.unionByName(body_df).selectExpr(
        f"{section_number} AS section", "*"
    )


def render_markdown_page(title: str, results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the numbered lines of a Markdown page with one section per result."""
    sections = [
        _render_section(number, name, df)
        for number, (name, df) in enumerate(results.items(), start=1)
    ]
    title_df = sections[0].sparkSession.sql(
        f"SELECT 0 AS section, 0 AS n, {literal(f'# {title}')} AS line"
    )
    return union_all([title_df, *sections]).selectExpr(
        "row_number() OVER (ORDER BY section, n) AS line_number", "line"
    )
