"""Shuffles arrays of small records through Spark as compressed rows, called messages.

Operators that relate every token to the rest of the corpus would shuffle many times the corpus size as ordinary rows.
Instead, a task batches all its records for one destination into a single row, and Spark groups them by ``address``.

With very many addresses a task would have just a record or two for each. Messages are then routed through multiple
shuffles, as in a radix sort: each hop resolves one more digit of the address, so batches stay large at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridlens.llm.arrays import lengths_to_offsets, records, run_starts

# ``payload`` holds ``size`` records of ``width`` bytes each, and ``kind`` identifies their type. Multi-hop routing
# rebatches records at every hop, so ``route`` stores each record's final address and original sender.
MESSAGE_SCHEMA = "address INT, sender INT, kind INT, size INT, width INT, payload BINARY, route BINARY"

_ROUTE_DTYPE = np.dtype([("address", "i4"), ("sender", "i4")])


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle an array and compress it with zstd, which works well for small or sorted numbers."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
        .T
    )
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def decompress_array(payload: bytes, size: int, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(payload, size * dtype.itemsize, "zstd"), np.uint8
    )
    return (
        np.ascontiguousarray(byte_planes.reshape(dtype.itemsize, size).T)
        .ravel()
        .view(dtype)
    )


def get_address(table: pa.Table) -> int:
    return table["address"][0].as_py()


def filter_by_kind(parcels: pa.Table, kind: int) -> pa.Table:
    return parcels.filter(pc.equal(parcels["kind"], kind))


def receive(
    parcels: pa.Table, dtype: np.dtype, kind: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages of the given kind into parallel ``(values, senders)`` arrays, sorted by sender."""
    parcels = filter_by_kind(parcels, kind).sort_by("sender")
    values = _contents(parcels, "payload", dtype)
    if parcels["route"].null_count:
        return values, np.repeat(
            parcels["sender"].to_numpy(), parcels["size"].to_numpy()
        )
    senders = _contents(parcels, "route", _ROUTE_DTYPE)["sender"]
    order = _stable_argsort(senders)
    return values.take(order), senders[order]


def gather_replies(
    replies: pa.Table, dtype: np.dtype, addresses: np.ndarray, kind: int = 0
) -> np.ndarray:
    """Return reply values in the original request order. Expects exactly one value per request."""
    values = np.empty(len(addresses), dtype)
    values.put(
        _stable_argsort(addresses),
        receive(replies, dtype, kind)[0].reshape(len(addresses)),
    )
    return values


def _contents(parcels: pa.Table, column: str, dtype: np.dtype) -> np.ndarray:
    offsets = lengths_to_offsets(parcels["size"].to_numpy())
    values = np.empty(offsets[-1], dtype)
    for compressed, start, end in zip(parcels[column], offsets, offsets[1:]):
        values[start:end] = decompress_array(compressed.as_buffer(), end - start, dtype)
    return values


def _stable_argsort(addresses: np.ndarray) -> np.ndarray:
    # Downcast first, since NumPy uses radix sort for small integer types.
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def _build_messages(
    values: np.ndarray,
    next_hops: np.ndarray,
    sender: int,
    kind: int,
    route: np.ndarray | None,
) -> pa.Table:
    order = _stable_argsort(next_hops)
    offsets = np.append(np.flatnonzero(run_starts(next_hops[order])), len(order))
    groups = [order[start:end] for start, end in zip(offsets, offsets[1:])]
    header = (
        next_hops[order[offsets[:-1]]],
        sender,
        kind,
        np.diff(offsets),
        values.itemsize,
    )
    compressed = (
        [
            None if array is None else compress_array(array.take(group))
            for group in groups
        ]
        for array in (values, route)
    )
    return pa.table(
        [
            *(np.full(len(groups), field, np.int32) for field in header),
            *(pa.array(c, pa.binary()) for c in compressed),
        ],
        [column.split()[0] for column in MESSAGE_SCHEMA.split(", ")],
    )


def _route_to_next_hop(
    values: np.ndarray, route: np.ndarray, stride: int, current_address: int, kind: int
) -> pa.Table:
    """Build messages that forward each value to the block of ``stride`` addresses containing its destination."""
    return _build_messages(
        values,
        route["address"] // stride * stride + current_address % stride,
        current_address,
        kind,
        route,
    )


def _relay_messages(stride: int, parcels: pa.Table) -> pa.Table:
    def relay_kind(kind: int) -> pa.Table:
        messages = filter_by_kind(parcels, kind)
        values = _contents(
            messages, "payload", np.dtype((np.void, messages["width"][0].as_py()))
        )
        return _route_to_next_hop(
            values,
            _contents(messages, "route", _ROUTE_DTYPE),
            stride,
            get_address(messages),
            kind,
        )

    return pa.concat_tables(map(relay_kind, parcels["kind"].unique().to_pylist()))


def _apply_per_address(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy("address").applyInArrow(process_group, schema)


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages among ``addresses`` logical partitions, with at most ``fan_out`` destinations per task."""

    addresses: int
    fan_out: int

    @property
    def _strides(self) -> list[int]:
        num_hops = max(math.ceil(math.log(self.addresses, self.fan_out)), 1)
        return [
            math.ceil(self.addresses ** (1 / num_hops)) ** hop
            for hop in reversed(range(num_hops))
        ]

    def send(
        self, values: np.ndarray, addresses: np.ndarray, sender: int, kind: int = 0
    ) -> pa.Table:
        """Batch values into messages from within a task. Input order is preserved for each destination address."""
        if len(self._strides) == 1:
            return _build_messages(values, addresses, sender, kind, route=None)
        return _route_to_next_hop(
            values,
            records(_ROUTE_DTYPE, addresses, sender),
            self._strides[0],
            sender,
            kind,
        )

    def _arrived(self, parcels: DataFrame) -> DataFrame:
        for stride in self._strides[1:]:
            parcels = _apply_per_address(
                parcels, partial(_relay_messages, stride), MESSAGE_SCHEMA
            )
        return parcels

    def start(
        self,
        df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Group ``df`` by address and apply ``func`` to each group."""
        return _apply_per_address(df, func, schema)

    def answer(
        self,
        parcels: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        min_addresses: int = 0,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to each address's messages. Addresses below ``min_addresses`` run even if they have none."""
        placeholder_df = parcels.sparkSession.range(min_addresses).selectExpr(
            "CAST(id AS INT) AS address"
        )
        routed_df = self._arrived(parcels)
        return _apply_per_address(
            routed_df.unionByName(placeholder_df, True) if min_addresses else routed_df,
            func,
            schema,
        )

    def deliver(
        self,
        parcels: DataFrame,
        df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup ``df`` and the messages by address, and apply ``func`` to each group's rows and messages, if any."""
        cogrouped = df.groupBy("address").cogroup(
            self._arrived(parcels).groupBy("address")
        )
        return cogrouped.applyInArrow(
            lambda rows, messages: func(rows, messages), schema
        )
