"""Builders and helpers for small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "tre", "Sun", "ve", "ör", "ña", "pil", "do", "ex", "ul"]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "address key digest tie place keep_id serial order lot parts stripe first id identity stay learned size content"
).split()


def generate_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def edge_case_rows() -> list[tuple[int, str | None]]:
    """Return ``(doc_id, text)`` rows with edge-case texts and unique IDs."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "ONE",
        "two\x00words \x00",
        "né ß 漢字 🙂🙂 İ\x1c\x85",
        "a" * 5000,
        "ab " * 3000,
        "\n" * 300,
        generate_text("long", 30_000),
    ]
    return [(-3 - 2 * i, text) for i, text in enumerate(texts)] + [
        (2**62, generate_text("last", 80))
    ]


def documents(spark, rows, clashing: bool = False):
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (
        [f"map('{name}', 1) AS `{name}`" for name in CLASHING_COLUMNS]
        if clashing
        else []
    )
    return spark.createDataFrame(table).selectExpr("*", *extra_columns)


def collect_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic, null-safe order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: (row[0] is None, row[0] or 0, repr(row))
    )


def run_duckdb_sql(df, sql: str) -> list[tuple]:
    """Run a DuckDB query with ``df`` registered as the ``documents`` table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.register("documents", df.toArrow())
        return sort_rows(connection.sql(sql).fetchall())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
