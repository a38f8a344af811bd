"""Copies tables to and from a relational database over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from gridlens.schema import Table
from gridlens.sources.scratch import runs_locally

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.gridlens.jdbc."

_TIMESTAMP_TYPE = "TIMESTAMP_NTZ"
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    Timestamps are stored as ISO strings, because JDBC converts them using each machine's time zone, which
    shifts values that fall in a DST transition.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if not (self.url or "").startswith("jdbc:"):
            raise ValueError(
                "missing connection setting: url, which must start with 'jdbc:'"
            )
        if missing := [name for name, value in self.options.items() if not value]:
            raise ValueError(f"missing connection settings: {', '.join(missing)}")

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build a ``Database`` from the session's ``spark.gridlens.jdbc.*`` settings, or return None if none are set.

        The settings are ``url``, the number of parallel ``connections`` per table, and any JDBC options.
        """
        settings = spark.conf.getAll.items()
        options = {
            k.removeprefix(SETTINGS_PREFIX): value
            for k, value in settings
            if k.startswith(SETTINGS_PREFIX)
        }
        if not options:
            return None
        return cls(
            options.pop("url", ""),
            options,
            int(options.pop("connections", cls.connections)),
        )

    def _read(self, spark: SparkSession, **options) -> DataFrame:
        return spark.read.load(
            format="jdbc",
            url=self.url,
            **{"fetchsize": 10_000, **self.options, **options},
        )

    def _extent(
        self, spark: SparkSession, table: Table
    ) -> tuple[int, int | None, int | None]:
        """Return the row count and the minimum and maximum id, computed in the database."""
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        key = dialect.quoteIdentifier(table.id_column)
        query = f"SELECT COUNT(*) AS n, MIN({key}) AS lowest, MAX({key}) AS highest FROM {table.name}"
        return tuple(self._read(spark, query=query).collect()[0])

    def write(self, table: Table, df: DataFrame) -> None:
        """Create the table, or truncate it if it exists, and insert ``df`` by column name.

        Each task commits its own rows, so losing an executor just after a commit makes Spark insert duplicates.
        The row count is therefore verified after the write, and the table is rewritten on a mismatch.
        """
        columns = (
            f"CAST({c} AS STRING) AS {c}" if dtype == _TIMESTAMP_TYPE else c
            for c, dtype in table.columns.items()
        )
        options = {"batchsize": 10_000, "truncate": True, **self.options}
        writer = (
            df.selectExpr(*columns)
            .repartition(self.connections, table.id_column)
            .write.format("jdbc")
        )
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            writer.options(url=self.url, dbtable=table.name, **options).mode(
                "overwrite"
            ).save()
            written_count, _, _ = self._extent(df.sparkSession, table)
            if written_count == expected_count:
                return
            logger.warning(
                "%s holds %d rows instead of %d",
                table.name,
                written_count,
                expected_count,
            )
        raise RuntimeError(
            f"{table.name} did not arrive whole in {_WRITE_ATTEMPTS} attempts"
        )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a table in parallel, partitioned by id range, and cast it to its declared schema.

        ``payload_id`` is optional, as a fact table populated by another tool may not have it.
        """
        _, min_id, max_id = self._extent(spark, table)
        df = self._read(
            spark,
            dbtable=table.name,
            partitionColumn=table.id_column,
            lowerBound=int(min_id or 0),
            upperBound=int(max_id or 0),
            numPartitions=self.connections,
            # Disable predicate pushdown, because the database's collation may ignore case or trailing spaces.
            pushDownPredicate=False,
            preferTimestampNTZ=True,
        )
        if "payload_id" not in map(str.lower, df.columns):
            df = df.selectExpr("*", "NULL AS payload_id")
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in table.columns.items())
        )


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory database, dropped on exit. Local mode only: other processes cannot access it."""
    if not runs_locally(spark):
        raise ValueError(f"missing connection setting: {SETTINGS_PREFIX}url")
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:gridlens_{uuid.uuid4().hex}"
    driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        # More connections would only contend for the same pages.
        yield Database(url, connections=2)
    finally:
        # Derby raises an exception to signal a successful drop.
        with suppress(Py4JJavaError):
            driver_manager.getConnection(f"{url};drop=true")
