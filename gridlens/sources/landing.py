"""Reads and writes the landing zone: JSON Lines files with one response per line and the body as a raw string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline_outer

from gridlens.functions.expressions import all_not_null
from gridlens.schema import PAYLOADS

_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Status and body are null for an unanswered request. All other fields come from the request itself.
_REQUIRED_COLUMNS = tuple(
    column for column in PAYLOADS.columns if column not in ("status", "body")
)


def write_landing(payloads: DataFrame, landing_dir: str) -> None:
    """Append responses to a landing directory."""
    payloads.select(*PAYLOADS.columns).write.mode("append").options(**_FORMATS).json(
        landing_dir
    )


def parse_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse batch or streaming lines into responses. ``unreadable_line`` is the raw line if invalid, else null."""
    # The parser's default string limit is 20 million characters, which a full-history response body can exceed.
    options = {
        **_FORMATS,
        "columnNameOfCorruptRecord": "malformed",
        "maxStringLen": str(2**31 - 1),
    }
    parsed = from_json("value", f"{PAYLOADS.ddl}, malformed STRING", options)
    is_valid = f"malformed IS NULL AND {all_not_null(*_REQUIRED_COLUMNS)}"
    return (
        lines.filter("trim(value) <> ''")
        .select("value", *passthrough_columns, inline_outer(array(parsed)))
        .selectExpr(
            *PAYLOADS.columns,
            f"IF({is_valid}, NULL, value) AS unreadable_line",
            *passthrough_columns,
        )
    )


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory with ``parse_lines``, adding each file's modification time as ``landed_at``.

    Filtering on that column prunes whole files.
    """
    lines = spark.read.text(landing_dir).selectExpr(
        "value", "_metadata.file_modification_time AS landed_at"
    )
    return parse_lines(lines, "landed_at")


def stream_landing(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream and parse the files that arrive in a landing directory; see ``parse_lines``."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return parse_lines(reader.text(landing_dir))


def filter_readable_responses(lines: DataFrame) -> DataFrame:
    return lines.filter("unreadable_line IS NULL").drop("unreadable_line")


def unreadable_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("unreadable_line IS NOT NULL").select("unreadable_line")
