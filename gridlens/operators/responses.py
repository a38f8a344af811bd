"""Parses, validates and flattens the feed's JSON responses entirely in the JVM, parsing each body once.

A body contains series of points; for exchanges the series are nested one level deeper, under a country::

    {"included": [{"attributes": {"title": SERIES, "values": [{"value": 1.5, "datetime": "2024-10-27T02:..."}]}}]}
    {"included": [{"attributes": {"title": COUNTRY, "content": [{"attributes": {"title": FLOW, "values": [...]}}]}}]}
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridlens.functions.dates import (
    is_valid_time,
    month_number,
    parse_date,
    time_in_seconds,
)
from gridlens.functions.expressions import evaluate_once, literal, literals
from gridlens.functions.labels import capitalized
from gridlens.operators.sizing import is_underpartitioned, split_by_bloom_filter
from gridlens.schema import (
    EXCHANGES,
    FACT_TABLES,
    GENERATION,
    PAYLOADS,
    PRICES,
    FactTable,
)

REJECTION_REASONS = (
    "unknown_dataset",
    "bad_status",
    "blank_body",
    "bad_json",
    "bad_point",
)

# SQL predicates on response columns.
HAS_BAD_STATUS = "NOT (status <=> 200)"
HAS_BLANK_BODY = r"NOT coalesce(body RLIKE r'[^ \t\r\n]', false)"
IS_REJECTED = f"verdict IN ({literals(REJECTION_REASONS)})"

# The order in which responses are applied.
FETCH_ORDER = ("fetched_at", "payload_id")

ENVELOPE_COLUMNS = tuple(column for column in PAYLOADS.columns if column != "body")

# Key columns of an exploded ``point``. Day, time and offset come from its datetime string, with no UTC conversion.
POINT_KEY = {
    "day": "CAST(substr(point.datetime, 1, 10) AS DATE)",
    "second_of_day": time_in_seconds("point.datetime", start=12),
    "utc_offset": "substr(point.datetime, 24, 6)",
    "country": capitalized("point.country"),
}

# Accept only standard JSON, with no limits on nesting depth, number length or string length.
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# A random JSON key, so that a response body cannot spoof it.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def _attributes_schema(array_field: str, element_type: str) -> str:
    return f"STRUCT<attributes: STRUCT<title: STRING, `{array_field}`: ARRAY<{element_type}>>>"


def _body_schema(table: FactTable) -> str:
    """Return a schema with only the fields the table reads, so that other fields may hold any value."""
    share_field = ", percentage: DOUBLE" if table is GENERATION else ""
    series_schema = _attributes_schema(
        "values", f"STRUCT<datetime: STRING, value: DOUBLE{share_field}>"
    )
    return f"STRUCT<included: ARRAY<{_attributes_schema('content', series_schema) if table is EXCHANGES else series_schema}>, {_SENTINEL_KEY}: BOOLEAN>"


def _flat_map(array_expr: str, lambda_var: str, lambda_body: str) -> str:
    """Return a SQL expression that flat-maps ``lambda_body`` over an array, treating null results as empty."""
    return f"flatten(array_compact(transform({array_expr}, {lambda_var} -> {lambda_body})))"


def _points(table: FactTable, document: str) -> str:
    """Return a SQL expression for a parsed body's points in document order, with one schema for all datasets."""
    fields = {
        "country": "border.attributes.title" if table is EXCHANGES else "''",
        "title": "series.attributes.title",
        "datetime": "point.datetime",
        "value": "point.value",
        "share": "point.percentage" if table is GENERATION else "CAST(NULL AS DOUBLE)",
    }
    point_struct = (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )
    series_points = f"transform(series.attributes.`values`, point -> {point_struct})"
    if table is EXCHANGES:
        return _flat_map(
            f"{document}.included",
            "border",
            _flat_map("border.attributes.content", "series", series_points),
        )
    return _flat_map(f"{document}.included", "series", series_points)


def _parse_body_expr(table: FactTable) -> str:
    """Return SQL that parses ``body`` into points, or null unless it is a single JSON object matching the schema.

    ``from_json`` ignores anything after the first value. To detect trailing content, the body is wrapped in an array
    and followed by a sentinel, which parses as the second and last element only if the body is a single value. A body
    cannot spoof this without knowing the sentinel key.
    """
    wrapped = (
        f"""concat('{{"{_SENTINEL_KEY}":[', body, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    )
    schema = f"{_SENTINEL_KEY} ARRAY<{_body_schema(table)}>, unreadable STRING"
    document = f"get(parsed.{_SENTINEL_KEY}, 0)"
    sentinel = f"get(parsed.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}"
    is_valid = f"parsed.unreadable IS NULL AND {sentinel} AND {document} IS NOT NULL"
    options = f"map({', '.join(map(literals, _JSON_OPTIONS.items()))})"
    points = f"IF({is_valid}, coalesce({_points(table, document)}, array()), NULL)"
    # Bind the parsed body to a lambda variable so that it is parsed once, however often it is referenced.
    return f"transform(array(from_json({wrapped}, {literal(schema)}, {options})), parsed -> {points})[0]"


def _distinct_slices(start: int, length: int) -> str:
    """Return SQL for the distinct date or time substrings in ``points``, to avoid validating every point."""
    return f"array_distinct(transform(points.datetime, stamp -> substr(stamp, {start}, {length})))"


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``payload_id`` before parsing.

    Duplicates are detected from the id column alone, and only those rows are shuffled. All other bodies are parsed in
    their input partitions, unless there are too few partitions to use all cores.
    """
    if is_underpartitioned(payloads):
        parallelism = payloads.sparkSession.sparkContext.defaultParallelism
        return payloads.repartition(parallelism, "payload_id").dropDuplicates(
            ["payload_id"]
        )
    unique_payloads, possible_duplicates = split_by_bloom_filter(
        payloads,
        payloads.groupBy("payload_id").count().filter("count > 1").drop("count"),
    )
    return unique_payloads.unionByName(
        possible_duplicates.dropDuplicates(["payload_id"])
    )


def parse_responses(
    payloads: DataFrame, tables: Sequence[FactTable] = FACT_TABLES
) -> DataFrame:
    """Deduplicate, parse and validate payloads, returning one row per response with its ``verdict`` and ``points``.

    The verdict is the first of ``REJECTION_REASONS`` that applies, otherwise ``empty`` if there are no points,
    otherwise ``ok``. Datasets not in ``tables`` are unknown. Only ok responses have ``points``, ``point_count``,
    ``first_day``, ``last_day``, the ``months`` with points and a target table (``feeds``); only rejected ones keep
    their ``body``. A number that overflows a double counts as bad JSON. Malformed bodies never raise an error.
    """
    datasets_by_parse_expr = defaultdict(list)
    for table in tables:
        datasets_by_parse_expr[_parse_body_expr(table)].append(table.name)
    parse_branches = " ".join(
        f"WHEN dataset IN ({literals(names)}) THEN {parse_expr}"
        for parse_expr, names in datasets_by_parse_expr.items()
    )
    has_bad_point = f"""exists(points, point -> point.country IS NULL OR point.title IS NULL)
        OR exists(days, day -> day IS NULL)
        OR (dataset = '{PRICES.name}' AND NOT forall({_distinct_slices(12, 8)}, text -> {is_valid_time("text")}))"""
    has_infinity = "arrays_overlap(concat(points.value, points.share), array(double('inf'), double('-inf')))"
    verdict = f"""CASE
        WHEN dataset NOT IN ({literals(table.name for table in tables)}) THEN 'unknown_dataset'
        WHEN {HAS_BAD_STATUS} THEN 'bad_status'
        WHEN {HAS_BLANK_BODY} THEN 'blank_body'
        WHEN points IS NULL OR {has_infinity} THEN 'bad_json'
        WHEN {has_bad_point} THEN 'bad_point'
        WHEN size(points) = 0 THEN 'empty'
        ELSE 'ok' END"""
    ok_only_columns = {
        "feeds": "dataset",
        "points": "points",
        "point_count": "CAST(size(points) AS BIGINT)",
        "first_day": "array_min(days)",
        "last_day": "array_max(days)",
        "months": f"array_distinct(transform(days, day -> {month_number('day')}))",
    }
    return (
        deduplicate_payloads(payloads)
        .select(
            *PAYLOADS.columns,
            evaluate_once(
                points=f"CASE WHEN {HAS_BAD_STATUS} THEN NULL {parse_branches} END"
            ),
        )
        .select(
            "*",
            evaluate_once(
                days=f"transform({_distinct_slices(1, 10)}, text -> {parse_date('text')})"
            ),
        )
        .select("*", evaluate_once(verdict=verdict))
        .selectExpr(
            *ENVELOPE_COLUMNS,
            f"IF({IS_REJECTED}, body, NULL) AS body",
            "verdict",
            *(
                f"IF(verdict = 'ok', {expr}, NULL) AS {name}"
                for name, expr in ok_only_columns.items()
            ),
        )
    )


def parse_valid_responses(payloads: DataFrame, *tables: FactTable) -> DataFrame:
    """Return the parsed ok responses for ``tables``. The dataset and status filters are pushed down to the scan."""
    successful_payloads = payloads.filter(
        f"dataset IN ({literals(table.name for table in tables)}) AND status = 200"
    )
    return parse_responses(successful_payloads, tables).filter("verdict = 'ok'")


def explode_points(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode parsed responses into one row per ``point``, with its zero-based ``position`` in the body."""
    return responses.selectExpr(
        *passthrough_columns, "posexplode(points) AS (position, point)"
    )


def to_fact_rows(
    responses: DataFrame, table: FactTable, *passthrough_columns: str
) -> DataFrame:
    """Return one row per parsed point, with ``passthrough_columns``, ``position`` and the table's data columns."""
    fields = {
        **POINT_KEY,
        table.label: "point.title",
        table.measure: "point.value",
        "share": "point.share",
    }
    data_exprs = (f"{fields[column]} AS {column}" for column in table.data_columns)
    return explode_points(responses, *passthrough_columns).selectExpr(
        *passthrough_columns, "position", *data_exprs
    )
