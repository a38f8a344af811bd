"""The feed's labels, and expressions that match and normalise them."""

from __future__ import annotations

from gridlens.functions.expressions import literals

# Series titles exactly as they appear in the feed.
RENEWABLE_SOURCES = (
    "Eólica",
    "Hidráulica",
    "Solar térmica",
    "Solar fotovoltaica",
    "Otras renovables",
    "Residuos renovables",
)
SOLAR_SOURCES = ("Solar térmica", "Solar fotovoltaica")
WIND_SOURCE = "Eólica"
TOTAL_GENERATION = "Generación total"
EXPORT_FLOW = "Exportación"
IMPORT_FLOW = "Importación"
BALANCE_FLOW = "saldo"
REAL_DEMAND = "Demanda"
FORECAST_DEMAND = "Demanda prevista"
SPOT_PRICE = "spot"
TARIFF_PRICE = "PVPC"


def matches(column: str, *labels: str) -> str:
    """Check whether a column equals one of ``labels``, ignoring case but not spaces or accents; null for null input.

    An exact match is tried first. The fallback is an anchored regex, which fails at the first mismatched character,
    whereas ``lower`` would run full Unicode case mapping on every accented label.
    """
    patterns = (
        "".join(c if c.isalnum() or c == " " else rf"\x{{{ord(c):x}}}" for c in label)
        for label in labels
    )
    return rf"({column} IN ({literals(labels)}) OR {column} RLIKE r'(?iu)\A(?:{'|'.join(patterns)})\z')"


def capitalized(text: str) -> str:
    """Uppercase the first character and lowercase the rest, unlike ``initcap``, which capitalises every word."""
    return f"concat(upper(substr({text}, 1, 1)), lower(substr({text}, 2)))"


# Predicates on fact table columns.
IS_SOURCE = f"NOT {matches('source', TOTAL_GENERATION)}"
IS_RENEWABLE = matches("source", *RENEWABLE_SOURCES)
IS_EXPORT = matches("flow", EXPORT_FLOW)
IS_IMPORT = matches("flow", IMPORT_FLOW)
IS_BALANCE = matches("flow", BALANCE_FLOW)
IS_REAL_DEMAND = matches("series", REAL_DEMAND)
IS_FORECAST_DEMAND = matches("series", FORECAST_DEMAND)
IS_SPOT = matches("series", SPOT_PRICE)
IS_TARIFF = matches("series", TARIFF_PRICE)
