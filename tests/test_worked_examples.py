"""Test the built-in queries on small synthetic datasets against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from gridlens.catalog import ready_made_queries
from gridlens.schema import AUDIT_LOG, DEMAND, GENERATION, PRICES
from tests.builders import body, edit, point, make_response, series
from tests.compare import assert_same_rows, collect_sorted
from tests.messy_data import write_data_folder

# A Wednesday, the leap day, a Friday, and the Sunday when DST ends (02:00 occurs twice).
FEB28 = date(2024, 2, 28)
FEB29 = date(2024, 2, 29)
MAR1 = date(2024, 3, 1)
AUTUMN = date(2024, 10, 27)
NOON = datetime(2026, 1, 31, 12)
LATER = datetime(2026, 2, 1, 12)
TOTAL_GENERATION_LABEL = "Generación total"


def price(day, value, hour=0.0, name="spot", offset="+01:00"):
    return day, round(hour * 3600), offset, name, value


def make_audit_log_rows(*entries):
    return [dict(zip(AUDIT_LOG.columns, entry)) for entry in entries]


def make_february_prices_response(payload_id, *points):
    response_body = body(
        series(
            "spot",
            *(
                point(f"{day}T0{hour}:00:00.000+01:00", value)
                for day, hour, value in points
            ),
        )
    )
    return make_response(
        payload_id, "prices", response_body, ("2024-02-01", "2024-02-29")
    )


def make_demand_response(payload_id, fetched_at, *points):
    response_body = body(
        series("Demanda", *(point(str(day), value) for day, value in points))
    )
    return make_response(payload_id, "demand", response_body, fetched_at=fetched_at)


EXAMPLES = {}


def register_example(name, expected, **tables):
    EXAMPLES[name] = tables, expected


register_example(
    "column_changes",
    demand=[(FEB28, "Demanda", None), (FEB28, "Demanda", 1.0)],
    prices=[price(FEB28, 0.0)],
    row_updates=[
        edit(1, DEMAND, 1, FEB29, "DEMANDA", -1.0),
        # Reverted by the next update, which has a later timestamp but a lower ID.
        edit(3, DEMAND, 2, FEB28, "Demanda", 9.0),
        edit(2, DEMAND, 2, FEB28, "Demanda", 1.0, minute=1),
        edit(4, PRICES, 1, *price(FEB28, -0.0, hour=0.25, name="spot ")),
        edit(5, DEMAND, 7, FEB28, "no such row", 1.0),
    ],
    expected=[
        ("demand", 1, "day", "2024-02-28", "2024-02-29", None, None, False),
        ("demand", 1, "series", "Demanda", "DEMANDA", None, None, True),
        ("demand", 1, "value_mwh", None, None, None, -1.0, True),
        ("prices", 1, "second_of_day", None, None, 0.0, 900.0, True),
        ("prices", 1, "series", "spot", "spot ", None, None, False),
    ],
)
register_example(
    "audit_trail_check",
    demand=[(FEB29, "Demanda", 15.0), (None, "Demanda", None)],
    audit_log=make_audit_log_rows(
        (1, "demand", 1, "value_mwh", "1", "2.0"),
        (2, "demand", 1, "value_mwh", "2E0", "1.5E+01"),
        (3, "demand", 1, "series", "a", "b"),
        (4, "demand", 1, "series", "B", "demanda"),
        (5, "demand", 2, "day", "2024-02-29", "2023-02-29"),
        (6, "demand", 2, "value_mwh", "1", "n/d"),
        (7, "demand", 3, "series", "a", "b"),
        (8, "demand", 3, "series", "b", "c"),
        (9, "demand", 1, "flow", "a", "b"),
        (10, "Demand", 1, "series", "a", "b"),
    ),
    expected=[
        (4, "broken_chain", "demand", 1, "series"),
        (4, "stale", "demand", 1, "series"),
        (8, "row_gone", "demand", 3, "series"),
    ],
)
register_example(
    "cell_history",
    audit_log=make_audit_log_rows(
        (90_000, "t", 1, "c", "x", "b"),
        (5, "t", 1, "c", None, "b", LATER),
        (7, "t", 1, "C", "", None),
    ),
    expected=[
        ("t", 1, "c", 0, None, None, None, LATER, False),
        ("t", 1, "c", 1, 5, "b", LATER, None, False),
        ("t", 1, "c", 2, 90_000, "b", None, None, True),
        ("t", 1, "C", 0, None, "", None, None, False),
        ("t", 1, "C", 1, 7, None, None, None, True),
    ],
)
register_example(
    "audit_activity",
    audit_log=make_audit_log_rows(
        (1, "t", 1, "share", "1", "4E0", NOON),
        (2, "t", 1, "share", "4", "3", NOON),
        (3, "t", 1, "share", "NaN", "3", NOON),
        (4, "t", 2, "share", None, "", NOON),
        (5, "t", 2, "share", "", None, LATER),
        (6, "t", 2, "series", "1", "2", None),
    ),
    expected=[
        ("t", "share", 202601, 4, 2, 3, 1, 0, 2.0, 3.0),
        ("t", "share", 202602, 1, 1, 1, 0, 1, None, None),
        ("t", "series", None, 1, 1, 1, 0, 0, None, None),
    ],
)
register_example(
    "reload_changes",
    prices=[
        *(
            price(FEB29, value, hour)
            for hour, value in [(0, 9.0), (0, 1.0), (1, None), (2, 3.0), (3, 4.0)]
        ),
        price(MAR1, 5.0),
    ],
    payloads=[
        make_february_prices_response(1, (FEB29, 3, 4)),
        make_february_prices_response(
            2,
            (FEB29, 0, 1),
            (FEB29, 1, None),
            (FEB29, 2, 3),
            (FEB29, 2, 7),
            (FEB29, 4, 8),
            (MAR1, 0, 6),
        ),
    ],
    expected=[
        (1, FEB29, 7200, "+01:00", "spot", "changed", 4, 3.0, 7.0),
        (1, FEB29, 10800, "+01:00", "spot", "removed", 5, 4.0, None),
        (1, FEB29, 14400, "+01:00", "spot", "added", None, None, 8.0),
    ],
)
register_example(
    "report_restatement",
    generation=[
        (FEB28, "Eólica", 0.1),
        (FEB28, "Nuclear", 0.3),
        ("2020-01-01", "Nuclear", 5.0),
        (FEB28, TOTAL_GENERATION_LABEL, 0.4),
    ],
    row_updates=[
        edit(1, GENERATION, 1, "2025-01-01", "eólica", 0.2),
        edit(2, GENERATION, 4, FEB28, TOTAL_GENERATION_LABEL, 9.0),
    ],
    expected=[(1, 2024, 1, 0.4, 0.3, 25.0, 0.0), (1, 2025, 1, 0.0, 0.2, None, 100.0)],
)
register_example(
    "daily_system_facts",
    generation=[
        (FEB28, "EÓLICA", 2.0),
        (FEB28, "Nuclear", 8.0),
        (FEB28, TOTAL_GENERATION_LABEL, 10.0),
        (FEB29, "Nuclear", 4.0),
    ],
    demand=[
        (FEB28, "Demanda", 6.0),
        (FEB28, "Demanda prevista", 7.0),
        (FEB29, "demanda", 1.0),
        (None, "Demanda", 1.0),
    ],
    emissions=[(MAR1, "Carbón", 3.0)],
    exchanges=[
        (FEB28, None, "Saldo", 2.0),
        (FEB28, "A", "Importación", 9.0),
        (FEB29, "A", "saldo", -4.0),
    ],
    prices=[price(FEB28, 1.0), price(FEB28, 5.0, name="PVPC")],
    expected=[
        (1, FEB28, 10.0, 2.0, 6.0, None, 2.0, 3.0, 1.0, 5.0, 50.0),
        (1, FEB29, 4.0, 0.0, 1.0, None, -4.0, None, None, None, None),
        (1, MAR1, None, None, None, 3.0, None, None, None, None, None),
    ],
)
register_example(
    "payload_revisions",
    payloads=[
        make_demand_response(
            3, "2024-03-01T05:00", (FEB28, 9), (FEB28, 1), (FEB29, 5), (MAR1, 2)
        ),
        make_demand_response(1, "2024-03-02T05:00", (FEB28, 4), (FEB29, 5)),
        *[make_demand_response(2, "2024-03-09T05:00", (FEB28, None))] * 2,
    ],
    expected=[("demand", 1, 3, 2, 1, 2, 3.0, 10)],
)
register_example(
    "payload_field_drift",
    payloads=[
        *[make_response(1, "x", '{"a": [{"b": 1}, {"b": 2.5}, 3]}', fetched_at=NOON)]
        * 2,
        make_response(2, "x", '{"a": [{"b": "1"}], "A": null}', fetched_at=LATER),
        make_response(3, "x", '{"failed": true}', status=500),
        make_response(4, "x", '{"cut": 1'),
    ],
    expected=[
        ("x", "a", "array", 2, 2, NOON, LATER),
        ("x", "a.b", "number", 2, 1, NOON, NOON),
        ("x", "a.b", "string", 1, 1, LATER, LATER),
        ("x", "A", "null", 1, 1, LATER, LATER),
    ],
)
register_example(
    "flatten_demand_emissions",
    payloads=[
        *[
            make_response(
                1,
                "demand",
                body(
                    series(
                        "Demanda prevista", *[point("2024-02-29T23:30:00-11:00", 2)] * 2
                    )
                ),
            )
        ]
        * 2,
        make_response(
            2, "emissions", body(series("Carbón", {"datetime": "2024-03-01"}))
        ),
        make_response(3, "generation", body(series("Carbón", point("2024-03-01")))),
        make_response(
            4,
            "demand",
            body(series("Demanda", point("2024-03-01"), point("2023-02-29"))),
        ),
    ],
    expected=[
        *[("demand", 1, 1, FEB29, "Demanda prevista", 2.0)] * 2,
        ("emissions", 2, 1, MAR1, "Carbón", None),
    ],
)
register_example(
    "load_lag",
    demand=[
        {"day": day, "loaded_at": loaded_at}
        for day, loaded_at in [
            (FEB28, "2024-02-28T09:00"),
            (FEB28, "2024-03-06T23:59"),
            (FEB29, "2024-03-08T00:00"),
            (MAR1, "2024-03-01T23:59"),
            (AUTUMN, "2024-10-26T06:00"),
            ("2024-05-05", None),
        ]
    ],
    expected=[("demand", 1, 2024, 4, 2, 1, 3.5, 8)],
)
register_example(
    "label_variants",
    generation=[
        (FEB28, source)
        for source in ("Eólica", "Eólica", " eolica", "Nuclear", None, "a  b", "A b")
    ],
    emissions=[(FEB28, "nuclear")],
    expected=[
        ("generation", "source", "Eólica", "eolica", 2, "Eólica"),
        ("generation", "source", " eolica", "eolica", 1, "Eólica"),
        ("generation", "source", "A b", "a b", 1, "A b"),
        ("generation", "source", "a  b", "a b", 1, "A b"),
    ],
)
register_example(
    "table_health",
    demand=[
        *[
            (FEB28, "", 1.0),
            (FEB28, "", 1.0),
            (FEB29, "a", 1.0),
            (FEB29, "a", None),
            (FEB29, "A", 2.0),
        ],
        *[(None, "a", None), (None, "a", 3.0)],
    ],
    expected=[("demand", 1, 7, 2, 2, 3, 2, 1)],
)
register_example(
    "demand_forecast_error",
    demand=[
        *[
            (FEB28, "Demanda", 999.0),
            (FEB28, "DEMANDA", 100.0),
            (FEB28, "Demanda prevista", 101.0),
        ],
        *[
            (FEB29, "Demanda", 50.0),
            (FEB29, "Demanda prevista", 43.0),
            (FEB29, "Demanda prevista", None),
        ],
        *[
            (MAR1, "Demanda", 0.0),
            (MAR1, "Demanda prevista", 5.0),
            (AUTUMN, "Demanda", 5.0),
        ],
    ],
    expected=[(1, 2024, 2, 4.0, 5.0, 7.5, 96.0)],
)
register_example(
    "generation_rollup",
    generation=[
        (FEB29, "Eólica", 1.0),
        (FEB29, "Nuclear", 2.0),
        (MAR1, "Nuclear", 4.0),
        (MAR1, TOTAL_GENERATION_LABEL, 4.0),
    ],
    expected=[
        (area, year, month, renewable, source, mwh, days)
        for area in (1, None)
        for renewable, sources, periods in [
            (None, [None], [(2, 3.0, 1), (3, 4.0, 1), (None, 7.0, 2)]),
            (True, [None, "Eólica"], [(2, 1.0, 1), (None, 1.0, 1)]),
            (False, [None, "Nuclear"], [(2, 2.0, 1), (3, 4.0, 1), (None, 6.0, 2)]),
        ]
        for source in sources
        for month, mwh, days in periods
        for year in ([2024] if month else [2024, None])
    ],
)
register_example(
    "emission_intensity",
    generation=[
        (FEB28, "Carbón", 1.0),
        (FEB28, "Eólica", 1.0),
        (FEB29, "Carbón", 1.0),
        (MAR1, "Carbón", 50.0),
    ],
    emissions=[
        (FEB28, "b", 0.1),
        (FEB29, "b", 0.2),
        (FEB28, "a", 0.3),
        (MAR1, TOTAL_GENERATION_LABEL, 9.0),
        (AUTUMN, "c", 9.0),
    ],
    expected=[(1, 2024, 2, 3.0, 0.6, 0.2, "a", 0.3)],
)
register_example(
    "hourly_prices_utc",
    prices=[
        *(
            price(AUTUMN, value, hour, offset="+02:00")
            for hour, value in [(2, 99.0), (2, 1.0), (2.75, 3.0), (2, None)]
        ),
        price(AUTUMN, 5.0, 2),
        price(AUTUMN, 7.0, 2, offset="00"),
        price(MAR1, 8.0),
    ],
    expected=[
        (1, "spot", datetime(2024, 10, 27, 0), 2, 2.0, 1.0, 3.0),
        (1, "spot", datetime(2024, 10, 27, 1), 1, 5.0, 5.0, 5.0),
        (1, "spot", datetime(2024, 2, 29, 23), 1, 8.0, 8.0, 8.0),
    ],
)
register_example(
    "tariff_spot_spread",
    prices=[
        *[
            price(AUTUMN, 1.0, 2),
            price(AUTUMN, 3.0, 2.25),
            price(AUTUMN, 12.0, 2, "pvpc"),
        ],
        *[
            price(AUTUMN, 6.0, 2, offset="+02:00"),
            price(AUTUMN, 4.0, 2, "PVPC", "+02:00"),
        ],
        *[
            price(AUTUMN, 1.0, 9.995),
            price(AUTUMN, 2.0, 9, "PVPC"),
            price(AUTUMN, 1.0, 12),
        ],
    ],
    expected=[
        (1, 2024, "h00_07", 2, 8.0, 4.0, 4.0, -2.0, 10.0),
        (1, 2024, "h08_09", 1, 2.0, 1.0, 1.0, 1.0, 1.0),
    ],
)
register_example(
    "price_profile",
    prices=[
        *(price(FEB29, value, 23.75) for value in (-10.0, 0.0, 10.0, 40.0, None)),
        *[price(AUTUMN, 5.0), price(MAR1, 1.0, 24)],
    ],
    expected=[
        (2024, 1, False, 23, 4, 10.0, -7.0, 5.0, 31.0, 50.0),
        (2024, 4, True, 0, 1, 5.0, 5.0, 5.0, 5.0, 0.0),
    ],
)
register_example(
    "price_volatility",
    prices=[
        price("2023-12-31", 10.0),
        price("2024-01-01", 1.0),
        price("2024-01-01", 5.0),
        price("2024-01-03", 9.0),
    ],
    expected=[
        (1, "spot", 2023, 1, None, 0.0, 0, None, None),
        (1, "spot", 2024, 2, 4.0, 2.0, 1, 7.0, 7.0),
    ],
)
register_example(
    "price_shock_index",
    prices=[
        *[
            price("2014-02-01", 10.0),
            price("2014-03-01", 0.0),
            price("2022-02-01", 80.0),
        ],
        *[
            price(FEB28, 10.0),
            price(FEB28, 30.0),
            price(FEB29, 60.0),
            price(MAR1, 20.0),
            price(MAR1, 9.0, name="PVPC"),
        ],
    ],
    expected=[
        (1, 2014, 2, 1, 10.0, 100.0, 12.5, 100.0),
        (1, 2014, 3, 1, 0.0, None, None, 0.0),
        (1, 2022, 2, 1, 80.0, 800.0, 100.0, 100.0),
        (1, 2024, 2, 2, 40.0, 400.0, 50.0, 50.0),
        (1, 2024, 3, 1, 20.0, None, None, 25.0),
    ],
)
register_example(
    "partner_ranking",
    exchanges=[
        *[
            (FEB28, "b", "Exportación", -0.1),
            (FEB29, "b", "exportación", -0.2),
            (FEB28, "Z", "Exportación", -0.3),
        ],
        *[
            (FEB28, "b", "Importación", 1.0),
            (FEB28, "b", "saldo", 0.7),
            ("2020-01-01", "b", "Saldo", 2.0),
        ],
        (FEB28, None, "Exportación", -9.0),
    ],
    expected=[
        (2020, "b", 0.0, 0.0, 2.0, 1, 1, 2.0),
        (2024, "Z", -0.3, 0.0, 0.0, 1, 2, 0.0),
        (2024, "b", -0.3, 1.0, 0.7, 2, 1, 2.7),
    ],
)
register_example(
    "capture_prices",
    generation=[
        (FEB28, "Eólica", 3.0),
        (FEB29, "Carbón", 1.0),
        (MAR1, "Carbón", 5.0),
        (MAR1, "Nuclear", 2.0),
    ],
    prices=[
        price(FEB28, 5.0),
        price(FEB28, 15.0),
        price(FEB29, 50.0),
        price(MAR1, 9.0, name="PVPC"),
    ],
    expected=[
        (2024, "Eólica", 3.0, 0.0, 30.0, 10.0, 50.0),
        (2024, "Carbón", 1.0, 5.0, 50.0, 50.0, 250.0),
        (2024, "Nuclear", 0.0, 2.0, 0.0, None, None),
    ],
)
register_example(
    "emissions_gap_fill",
    generation=[
        *(
            (date(2024, 1, day), source, 10.0)
            for day in range(1, 8)
            for source in ("Carbón", "Gas")
        ),
        *[("2024-01-07", "Carbón", 20.0), ("2024-01-08", "Carbón", 0.0)],
    ],
    emissions=[
        *(
            (date(2024, 1, day), "Carbón", value)
            for day, value in enumerate([1.0, 2.0, 3.0, 5.0, 6.0, 900.0], 1)
        ),
        *((date(2024, 1, day), "Gas", 1.0) for day in range(1, 5)),
    ],
    expected=[(1, date(2024, 1, 7), "Carbón", 20.0, 0.4, 6, 8.0)],
)
register_example(
    "renewable_price_effect",
    generation=[
        (date(year, 1, day_index + 1), source, value)
        for year, days in [(2023, 4), (2024, 5)]
        for day_index in range(days)
        for source, value in [
            ("Eólica", 10.0 * day_index),
            ("Carbón", 100.0 - 10 * day_index),
        ]
    ],
    prices=[
        price(date(year, 1, day_index + 1), value)
        for year in (2023, 2024)
        for day_index, value in enumerate([5.0, 3.0, 4.0, 1.0, 2.0])
    ],
    expected=[(1, 2023, 4, None, None, None), (1, 2024, 5, -0.08, 4.6, 0.64)],
)
register_example(
    "daily_load_lookback",
    generation=[
        (day, "Eólica", 1.0) for day in ("2026-10-26", "2026-10-27", "2026-11-02")
    ],
    payloads=[
        make_response(
            payload_id,
            "generation",
            body(series("Eólica", point(day, value))),
            (day, day),
        )
        for payload_id, (day, value) in enumerate(
            [("2026-10-26", 1000), ("2026-10-27", 100), ("2026-11-02", 10)]
        )
    ],
    expected=[
        ("generation", 1, 3, date(2026, 10, 26), date(2026, 11, 2), 2, 2, 111.0, None)
    ],
)
register_example(
    "stream_row_updates",
    demand=[(FEB28, "Demanda", 1.0), (FEB28, "Demanda", 2.0)],
    row_updates=[
        *[
            edit(1, DEMAND, 1, MAR1, "lower id", 3.0, minute=5),
            edit(2, DEMAND, 1, None, "last", None, minute=5),
        ]
        * 2,
        *[
            edit(3, DEMAND, 1, FEB29, "earlier", 4.0),
            edit(4, DEMAND, 9, FEB29, "no such row", 5.0),
        ],
    ],
    expected=[("demand", 1, 3, 2, None, "last", None)],
)
register_example(
    "stream_coverage",
    demand=[
        {"day": day, "loaded_at": "2024-03-07T23:59"}
        for day in (FEB28, FEB29, FEB29, None)
    ]
    + [{"day": MAR1}],
    expected=[
        ("demand", date(2024, 3, 7), 4, FEB28, FEB29, 1),
        ("demand", None, 1, MAR1, MAR1, 0),
    ],
)
register_example(
    "stream_band_prices",
    prices=[
        *[
            price(AUTUMN, 1.0, 2),
            price(AUTUMN, 2.0, 2, offset="+02:00"),
            price(AUTUMN, 6.0, 7 + 59 / 60, "PVPC"),
        ],
        *[
            price(AUTUMN, 99.0, 7 + 59.5 / 60),
            price(AUTUMN, None, 8),
            price(AUTUMN, -4.0, 22),
            price(None, 1.0),
        ],
    ],
    expected=[
        (1, AUTUMN, "h00_07", 3, 3.0, 1.0, 6.0),
        (1, AUTUMN, "h22_23", 1, -4.0, -4.0, -4.0),
    ],
)
register_example(
    "stream_latest_prices",
    prices=[
        *[
            price(AUTUMN, 1.0, 2),
            price(AUTUMN, 2.0, 2),
            price(AUTUMN, 3.0, 2.75, offset="+02:00"),
            price(FEB28, 4.0),
        ],
        *[
            price(AUTUMN, None, 9),
            price(AUTUMN, 5.0, 9, offset=""),
            price(MAR1, 6.0, name="Spot"),
        ],
    ],
    expected=[
        (
            1,
            "spot",
            datetime(2024, 10, 27, 1),
            2,
            2.0,
            datetime(2024, 10, 27, 0, 45),
            3.0,
        ),
        (1, "Spot", datetime(2024, 2, 29, 23), 7, 6.0, None, None),
    ],
)
register_example(
    "stream_supply_demand",
    generation=[
        (FEB28, "a", 1.0),
        (FEB28, "a", 3.0),
        (FEB29, "a", 0.0),
        (MAR1, TOTAL_GENERATION_LABEL, 5.0),
        (AUTUMN, "a", 1.0),
    ],
    demand=[
        *[(FEB28, "DEMANDA", 5.0), (FEB29, "Demanda", 1.0), (MAR1, "Demanda", 2.0)],
        (AUTUMN, "Demanda prevista", 1.0),
    ],
    expected=[
        (1, FEB28, 4.0, 5.0, 125.0, "paired"),
        (1, FEB29, 0.0, 1.0, None, "paired"),
        (1, MAR1, None, 2.0, None, "no_generation"),
        (1, AUTUMN, 1.0, None, None, "no_demand"),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example. Queries run concurrently because one small query leaves most cores idle."""

    def run_example(name, data_dir):
        return collect_sorted(
            ready_made_queries()[name](
                spark, str(write_data_folder(data_dir, EXAMPLES[name][0]))
            )
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
