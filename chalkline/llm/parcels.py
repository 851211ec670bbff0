"""Batched shuffling of many small records as compressed Arrow tables.

A shuffled Spark row costs tens of bytes, which outweighs a single word or hash. Operators that
shuffle a record per word therefore serialize each task's records for a destination into a parcel:
one (address, payload) row. Spark then groups the parcels by address, the shuffle key.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.corpus import get_shuffle_partitions, select_id_and_text
from chalkline.operators.frames import project

PARCEL_SCHEMA = "address int, payload binary"
# Maximum parcels sent per address, which keeps parcels large as the number of addresses grows.
MAX_FAN_OUT = 1024

# Records and their destination addresses.
AddressedRecords = tuple[pa.Table, np.ndarray]

_DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def pack_parcels(records: pa.Table, addresses: np.ndarray) -> pa.Table:
    """Serialize records into one parcel per distinct address, preserving their order."""
    order = np.argsort(addresses, kind="stable")
    destinations, starts = np.unique(addresses[order], return_index=True)
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 2), use_threads=False)
    payloads = []
    for start, stop in pairwise([*starts, len(order)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write(records.take(order[start:stop]))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "address": destinations.astype(np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack_parcels(parcels: pa.Table, schema: pa.Schema | None = None) -> pa.Table:
    """Deserialize `parcels` into one unordered table. `schema` is only required for empty input."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(item.as_buffer(), options=options)
        for item in parcels["payload"]
    )
    return pa.Table.from_batches(
        [b for stream in streams for b in stream], schema
    ).combine_chunks()


def partition_by_address(df: DataFrame, spread: int = 1) -> DataFrame:
    """Distribute addresses evenly over `spread` times the session's shuffle partition count.

    All consumers of the result reuse the same shuffle.
    """
    return df.repartitionById(spread * get_shuffle_partitions(df), "address")


def apply_per_address(
    func: Callable[..., pa.Table], *inputs: DataFrame, returns: str = PARCEL_SCHEMA
) -> DataFrame:
    """Call `func(address, *tables)` once per address on one or two address-partitioned inputs."""

    def apply(key: tuple[pa.Scalar], *tables: pa.Table) -> pa.Table:
        result = func(key[0].as_py(), *tables)
        pa.default_memory_pool().release_unused()
        return result

    first, *others = (df.groupBy("address") for df in inputs)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda key, a, b: apply(key, a, b), returns
        )
    return first.applyInArrow(lambda key, table: apply(key, table), returns)


def map_and_shuffle(
    func: Callable[..., AddressedRecords],
    *inputs: DataFrame,
    spread: int = 1,
    **kwargs: int,
) -> DataFrame:
    """Run `map_to_parcels` and repartition the result by address."""
    return partition_by_address(map_to_parcels(func, *inputs, **kwargs), spread)


def map_to_parcels(
    func: Callable[..., AddressedRecords],
    *inputs: DataFrame,
    n_addresses: int,
    bulk: int = 1,
) -> DataFrame:
    """Call `func` as in `apply_per_address` and pack its (records, addresses) output into parcels.

    Up to `MAX_FAN_OUT` addresses are reached directly. Each further factor of `MAX_FAN_OUT` adds a
    shuffle that collects records from several senders near their destination and repacks them; all
    hops then have the same fan-out. `bulk` multiplies that limit for senders with enough records
    to fill more parcels. A sender's records for one address arrive together and in order.
    """
    n_hops = next(n for n in count(1) if (bulk * MAX_FAN_OUT) ** n >= n_addresses)
    fan_out = math.ceil(n_addresses ** (1 / n_hops))
    strides = [fan_out**hop for hop in reversed(range(n_hops))]
    parcels = apply_per_address(
        lambda sender, *tables: _pack_for_next_hop(
            *func(sender, *tables), sender, strides[0]
        ),
        *inputs,
    )
    for stride in strides[1:]:
        parcels = apply_per_address(
            partial(_relay_parcels, stride=stride), partition_by_address(parcels)
        )
    return parcels


def bundle_documents(docs: DataFrame, bundle_bytes: int) -> tuple[DataFrame, int]:
    """Partition documents into bundles of about `bundle_bytes`; return parcels and bundle count.

    Bundles are assigned by a hash of doc_id and text, so recomputation is deterministic and
    duplicate texts are spread across bundles.
    """
    docs = select_id_and_text(docs)
    n_bytes = (
        docs.selectExpr("sum(coalesce(octet_length(text), 0) + 64)").first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_bundles = max(math.ceil(n_bytes / bundle_bytes), parallelism)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = pa.table(batch.select(_DOCUMENTS_SCHEMA.names)).cast(
                _DOCUMENTS_SCHEMA
            )
            yield from pack_parcels(records, batch["bundle"].to_numpy()).to_batches()

    bundled_docs = project(
        docs, "*", bundle=f"pmod(xxhash64(doc_id, text), {n_bundles})"
    )
    return (
        partition_by_address(bundled_docs.mapInArrow(pack_batches, PARCEL_SCHEMA)),
        n_bundles,
    )


def unpack_bundle(parcels: pa.Table) -> pa.Table:
    """Return a bundle's (doc_id, text) rows in deterministic order."""
    return unpack_parcels(parcels, _DOCUMENTS_SCHEMA).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )


def _pack_for_next_hop(
    records: pa.Table, addresses: np.ndarray, sender: int, stride: int
) -> pa.Table:
    """Pack parcels that route each record to its destination's range of `stride` addresses."""
    if stride > 1:
        records = records.append_column(
            "destination", pa.array(addresses.astype(np.int32))
        )
    return pack_parcels(records, addresses // stride * stride + sender % stride)


def _relay_parcels(address: int, parcels: pa.Table, stride: int) -> pa.Table:
    records = unpack_parcels(parcels)
    destinations = records["destination"].to_numpy()
    return _pack_for_next_hop(
        records.drop_columns("destination"), destinations, address, stride
    )
