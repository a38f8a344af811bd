"""Schemas for the feed, the five fact tables, manual edits and the audit log.

Dates and timestamps are local wall-clock values. They are never converted through the session's time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

Grain = Literal["month", "year"]


@dataclass(frozen=True, kw_only=True, eq=False)
class Table:
    """A table's schema and storage layout.

    A table with ``dated_by`` is partitioned by the calendar month or year of that column. ``grain`` selects
    which, unless the store has already recorded a grain for the table.
    """

    name: str
    columns: Mapping[str, str]
    id_column: str | None = None
    dated_by: str | None = None
    grain: Grain = "month"
    sorted_by: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, **layout) -> Table:
        """Create a table definition from the schema of ``df``."""
        return cls(name=name, columns=dict(df.dtypes), **layout)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class FactTable(Table):
    """A time series in long format, whose history is requested from the feed one calendar ``window`` at a time.

    ``key`` is the natural key within an area; the loaders don't enforce its uniqueness. ``label`` is the column that
    holds the title of the feed's series.
    """

    data_columns: tuple[str, ...]
    key: tuple[str, ...]
    label: str
    measure: str
    window: Grain


# The union of all fact tables' data columns. A manual edit includes all of them.
DATA_COLUMNS = {
    "day": "DATE",
    "second_of_day": "INT",
    "utc_offset": "STRING",
    "source": "STRING",
    "series": "STRING",
    "country": "STRING",
    "flow": "STRING",
    "value_mwh": "DOUBLE",
    "share": "DOUBLE",
    "value": "DOUBLE",
    "price_eur_mwh": "DOUBLE",
}


def _fact_table(
    name: str, key: tuple[str, ...], measures: tuple[str, ...], window: Grain
) -> FactTable:
    """Define a fact table. ``payload_id`` identifies a row's source response and is null for imported rows."""
    data_columns = {column: DATA_COLUMNS[column] for column in key + measures}
    return FactTable(
        name=name,
        columns={
            "id": "BIGINT",
            "area_id": "BIGINT",
            **data_columns,
            "loaded_at": "TIMESTAMP_NTZ",
            "payload_id": "BIGINT",
        },
        id_column="id",
        dated_by="day",
        sorted_by=("area_id", "day"),
        data_columns=tuple(data_columns),
        key=key,
        label=key[-1],
        measure=measures[0],
        window=window,
    )


GENERATION = _fact_table(
    "generation", ("day", "source"), ("value_mwh", "share"), "year"
)
DEMAND = _fact_table("demand", ("day", "series"), ("value_mwh",), "year")
EMISSIONS = _fact_table("emissions", ("day", "series"), ("value",), "year")
PRICES = _fact_table(
    "prices",
    ("day", "second_of_day", "utc_offset", "series"),
    ("price_eur_mwh",),
    "month",
)
EXCHANGES = _fact_table("exchanges", ("day", "country", "flow"), ("value_mwh",), "year")

# Listed in the order a daily load processes them.
FACT_TABLES = (GENERATION, DEMAND, EMISSIONS, PRICES, EXCHANGES)
FACT_NAMES = tuple(table.name for table in FACT_TABLES)

# DataFrames keyed by fact table.
Facts = Mapping[FactTable, DataFrame]

PAYLOADS = Table(
    name="payloads",
    columns={
        "payload_id": "BIGINT",
        "dataset": "STRING",
        "area_id": "BIGINT",
        "window_start": "DATE",
        "window_end": "DATE",
        "status": "INT",
        "fetched_at": "TIMESTAMP_NTZ",
        "body": "STRING",
    },
)

ROW_UPDATES = Table(
    name="row_updates",
    columns={
        "update_id": "BIGINT",
        "table_name": "STRING",
        "row_id": "BIGINT",
        "issued_at": "TIMESTAMP_NTZ",
        **DATA_COLUMNS,
    },
)

AUDIT_LOG = Table(
    name="audit_log",
    columns={
        "audit_id": "BIGINT",
        "table_name": "STRING",
        "row_id": "BIGINT",
        "column_name": "STRING",
        "old_value": "STRING",
        "new_value": "STRING",
        "logged_at": "TIMESTAMP_NTZ",
    },
    id_column="audit_id",
    dated_by="logged_at",
    sorted_by=("table_name", "row_id"),
)
