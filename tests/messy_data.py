"""Generate a small dataset dominated by edge cases. All data is synthetic, including the corrupted response bodies.

Values are sampled from short lists so that nulls, ties, duplicate keys, zero sums and overlapping responses are
frequent. Dates cluster around year boundaries, a leap day, both DST transitions and the run date.
"""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

from gridlens.schema import DATA_COLUMNS, EXCHANGES, FACT_TABLES, PRICES
from tests.builders import border, series, write_parquet_file
from tests.compare import ALL_TABLES

AREAS = [-3, 0, 1, 2, 2**40]
DAY_RANGE_STARTS = [
    "2014-03-01",
    "2022-03-01",
    "2024-02-27",
    "2024-12-29",
    "2025-03-01",
    "2026-03-28",
    "2026-10-24",
]
DAYS = [
    date.fromisoformat(start) + timedelta(n)
    for start in DAY_RANGE_STARTS
    for n in range(6)
]
RECENT_DAYS = [date(2026, 10, 27) + timedelta(n) for n in range(9)]
SOURCES = ["Eólica", "Solar térmica", "Nuclear", "Carbón", "Generación total"]
LABELS = {
    "generation": SOURCES,
    "demand": ["Demanda", "Demanda prevista"],
    "emissions": SOURCES[2:],
    "prices": ["spot", "spot", "PVPC"],
    "exchanges": ["Exportación", "Importación", "saldo"],
}
COUNTRIES = ["Francia", "Úrsalo", "costa BRUMOSA", "Total"]
MEASURES = [0.0, -0.0, -1.0, 1.0, 0.125, 2.5, -2.5, 10.0, 10.0, 37.75, 1500.0]
TIMES = [0, 900, 3600, 7200, 28740, 28770, 50400, 64800, 82800, 86399, 86400, -1]
OFFSETS = ["+01:00", "+01:00", "+02:00", "-03:30", "00", "", "+01:00 "]


class _MessyDataGenerator(random.Random):
    def sometimes_null(self, value):
        return None if self.random() < 0.06 else value

    def spelled(self, label):
        variants = [
            label.upper(),
            label.lower(),
            f"{label} ",
            unicodedata.normalize("NFD", label),
            "",
            f" {label}'\\",
        ]
        return label if self.random() < 0.8 else self.choice(variants)

    def stamp(self, days):
        # Midnight of 2026-09-06 doesn't exist in the time zone of the test session.
        day = self.choice([*days, date(2026, 9, 6)])
        return datetime(day.year, day.month, day.day) + timedelta(
            minutes=self.choice([0, 30, 61, 1410, 1439.9999])
        )

    def cell(self, table, column):
        if column == table.label:
            return self.spelled(self.choice(LABELS[table.name]))
        choices = {"day": DAYS, "second_of_day": TIMES, "utc_offset": OFFSETS}
        return self.choice(
            choices.get(
                column, MEASURES if DATA_COLUMNS[column] == "DOUBLE" else COUNTRIES
            )
        )

    def cells(self, table, columns):
        return {
            column: self.sometimes_null(self.cell(table, column)) for column in columns
        }

    def whole_price_days(self):
        """Yield rows for complete 24-hour price curves. Only three curves are generated, so areas often share one."""
        curves = [[self.choice(MEASURES) for _ in range(24)] for _ in range(3)]
        for area in AREAS:
            for day in self.sample(DAYS, 20):
                label = self.choice(LABELS["prices"])
                for hour, price in enumerate(self.choice(curves)):
                    values = (day, hour * 3600, "+01:00", label, price)
                    yield {"area_id": area, **dict(zip(PRICES.data_columns, values))}

    def fact_rows(self, table):
        rows = [
            {"area_id": self.choice(AREAS), **self.cells(table, table.data_columns)}
            for _ in range(600)
        ]
        if table is PRICES:
            rows = [*rows[:200], *self.whole_price_days()]
        rows += self.sample(rows, 30)
        ids = self.sample(range(-20, 2 * len(rows)), len(rows))
        timestamps = (self.sometimes_null(self.stamp(DAYS + RECENT_DAYS)) for _ in rows)
        return [
            {"id": row_id, **row, "loaded_at": timestamp}
            for row_id, row, timestamp in zip(ids, rows, timestamps)
        ]

    def window(self, table):
        day = self.choice(
            DAYS + [date(2013, 5, 5), date(2026, 12, 1), date(2027, 1, 1)]
        )
        if self.random() < 0.5:
            return self.choice(RECENT_DAYS), self.choice(RECENT_DAYS)
        if self.random() < 0.2:
            return day + timedelta(self.randrange(-9, 20)), day + timedelta(
                self.randrange(-9, 20)
            )
        if table.window == "year":
            return date(day.year, 1, 1), date(day.year, 12, 31)
        return day.replace(day=1), (day.replace(day=28) + timedelta(4)).replace(
            day=1
        ) - timedelta(1)

    def body(self, table, window):
        def make_point():
            day = self.choice([*window, *window, self.choice(DAYS + RECENT_DAYS)])
            timestamp = f"{day}T{self.choice(['00:00:00', '02:00:00', '23:59:59'])}{self.choice(['.000', ''])}+01:00"
            return {
                "value": self.sometimes_null(self.choice(MEASURES)),
                "percentage": 0.5,
                "datetime": timestamp,
            }

        def make_list(factory):
            return [factory() for _ in range(self.choice([0, 1, 1, 2, 2, 3]))]

        def make_series():
            return make_list(
                lambda: series(self.cell(table, table.label), *make_list(make_point))
            )

        def make_borders():
            return make_list(lambda: border(self.choice(COUNTRIES), *make_series()))

        entries = make_borders() if table is EXCHANGES else make_series()
        text = json.dumps(
            {"included": entries},
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        malformed_bodies = [
            None,
            " \n",
            text[:-1],
            f"{text}]",
            f"[{text}]",
            text.replace('"title"', '"name"', 1),
            text.replace("-03-", "-13-"),
            text.replace("T02:", "T24:"),
            text.replace("0.5", '"half"'),
        ]
        return text if self.random() < 0.9 else self.choice(malformed_bodies)

    def payload(self, payload_id):
        table = self.choice(FACT_TABLES)
        window = self.window(table)
        return {
            "payload_id": payload_id,
            "dataset": table.name if self.random() < 0.97 else table.name.title(),
            "area_id": self.choice([*AREAS, 77]),
            "window_start": window[0],
            "window_end": window[1],
            "status": 200 if self.random() < 0.96 else self.choice([None, 206, 503]),
            "fetched_at": self.stamp(RECENT_DAYS[:2]),
            "body": self.body(table, window),
        }

    def target(self, table):
        name = table.name if self.random() < 0.95 else table.name.upper()
        return {"table_name": name, "row_id": self.randrange(-20, 40)}

    def update(self, update_id):
        table = self.choice(FACT_TABLES)
        issued_at = self.stamp(RECENT_DAYS[:1])
        return {
            "update_id": update_id,
            **self.target(table),
            "issued_at": issued_at,
            **self.cells(table, DATA_COLUMNS),
        }

    def audit_entry(self, audit_id):
        table = self.choice(FACT_TABLES)
        column = self.choice([*table.data_columns, *table.data_columns, "share"])
        texts = (str(self.cell(table, column)) for _ in range(2))
        old, new = (
            self.sometimes_null(self.choice([text, text, text, "1.0E+01", "n/d"]))
            for text in texts
        )
        return {
            "audit_id": audit_id,
            **self.target(table),
            "column_name": column,
            "old_value": old,
            "new_value": new,
            "logged_at": self.sometimes_null(self.stamp(DAYS)),
        }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    payloads = [generator.payload(payload_id) for payload_id in range(500)]
    updates = [generator.update(update_id) for update_id in range(600)]
    return {
        **{table.name: generator.fact_rows(table) for table in FACT_TABLES},
        "payloads": payloads + generator.sample(payloads, 40),
        "row_updates": updates + generator.sample(updates, 40),
        "audit_log": [
            generator.audit_entry(audit_id)
            for audit_id in generator.sample(range(-99, 200_000), 2500)
        ],
    }


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write one Parquet file per table to `folder`. Tables missing from `tables` are written empty."""
    for table in ALL_TABLES:
        write_parquet_file(
            folder / f"{table.name}.parquet", table, tables.get(table.name, [])
        )
    return folder
