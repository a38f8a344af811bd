"""Builders for small test tables and API responses. All rows and response bodies are synthetic."""

import json
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridlens.plans.setup import create_tables, import_rows
from gridlens.schema import FACT_TABLES, FactTable, Table

RUN_TIME = datetime(2026, 11, 3, 6, 30)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_PARSERS = {"DATE": date.fromisoformat, "TIMESTAMP_NTZ": datetime.fromisoformat}


def arrow_table(table: Table, rows) -> pa.Table:
    """Build an Arrow table from dicts or, for a fact table, from tuples of its data columns.

    Dates and timestamps may be ISO strings. Fact rows default to sequential IDs starting at 1 and to area 1.
    Any other missing column is null.
    """
    if isinstance(table, FactTable):
        rows = [
            row if isinstance(row, dict) else dict(zip(table.data_columns, row))
            for row in rows
        ]
        rows = [
            {"id": row_id, "area_id": 1, **row} for row_id, row in zip(count(1), rows)
        ]

    def build_column(name, data_type):
        values = (row.get(name) for row in rows)
        parse = _PARSERS.get(data_type, str)
        return pa.array(
            [parse(value) if isinstance(value, str) else value for value in values],
            _ARROW_TYPES[data_type],
        )

    return pa.table(
        {
            name: build_column(name, data_type)
            for name, data_type in table.columns.items()
        }
    )


def make_df(spark, table: Table, rows=()):
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


def make_facts(spark, **rows_by_table):
    """Build a DataFrame for each of the five fact tables. Unspecified tables are empty."""
    return {
        table: make_df(spark, table, rows_by_table.get(table.name, ()))
        for table in FACT_TABLES
    }


def seed_store(store, **rows):
    """Initialize a store partitioned by month and load the rows into the named fact tables."""
    fact_dfs = {
        table: make_df(store.spark, table, rows[table.name])
        for table in FACT_TABLES
        if table.name in rows
    }
    return import_rows(create_tables(store), fact_dfs)


def write_parquet_file(path: Path, table: Table, rows) -> None:
    """Write rows to a single Parquet file. Fact tables omit ``payload_id``, as imported data does."""
    path.parent.mkdir(parents=True, exist_ok=True)
    data = arrow_table(table, rows)
    pq.write_table(
        data.drop_columns(["payload_id"]) if isinstance(table, FactTable) else data,
        path,
    )


def point(stamp: str, value=1.0, **more) -> dict:
    """Build a data point at the given timestamp, or at midnight if only a date is given."""
    return {
        "value": value,
        "datetime": stamp if len(stamp) != 10 else f"{stamp}T00:00:00.000+01:00",
        **more,
    }


def series(title, *points) -> dict:
    return {"attributes": {"title": title, "values": list(points)}}


def border(title, *flows) -> dict:
    return {"attributes": {"title": title, "content": list(flows)}}


def body(*entries) -> str:
    return json.dumps({"included": list(entries)})


def make_response(
    payload_id: int, dataset: str, text, window=("2026-11-01", "2026-11-03"), **more
) -> dict:
    """Build a successful response row for area 1. By default, fetch order follows ``payload_id``."""
    return {
        "payload_id": payload_id,
        "dataset": dataset,
        "area_id": 1,
        "window_start": window[0],
        "window_end": window[1],
        "status": 200,
        "fetched_at": "2026-11-03T05:00",
        "body": text,
        **more,
    }


def make_daily_response(payload_id, dataset, *days, window=None, **more):
    """Build a response with one data point per day, using ``payload_id`` as each point's value."""
    text = body(series("new", *(point(str(day), payload_id) for day in days)))
    return make_response(
        payload_id, dataset, text, window or (min(days), max(days)), **more
    )


def edit(update_id, table, row_id, *values, minute=0):
    issued_at = datetime(2026, 11, 1, 12, minute)
    metadata = {
        "update_id": update_id,
        "table_name": table.name,
        "row_id": row_id,
        "issued_at": issued_at,
    }
    return {**metadata, **dict(zip(table.data_columns, values))}
