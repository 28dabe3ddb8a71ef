"""Running Arrow functions on executors, over pieces of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.llm.arrays import raw_bytes, run_offsets
from logloom.session import get_shuffle_partitions

# So much text is worked on at once. The arrays derived from it take some tens of times as much.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def _ship_package_to_workers() -> None:
    """Let Python workers import the package from a checkout, in case it is not installed."""
    environment = SparkContext.getOrCreate().environment
    folders = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, folders)))


def _release_memory() -> None:
    """Hand freed buffers back to the system, since the worker lives on after its task."""
    pa.default_memory_pool().release_unused()


def slice_bounds(
    strings: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterable[tuple[int, int]]:
    """Cut rows into even slices that exceed ``max_bytes`` by one string at most."""
    _, offsets = raw_bytes(strings)
    n_slices = offsets[-1] // max_bytes + 1
    return pairwise(run_offsets(offsets[:-1] * n_slices // (offsets[-1] + 1)).tolist())


def _coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Join batches until they have ``min_bytes``. Spark cuts them by rows, which makes those of short rows tiny."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= min_bytes:
            batch = pa.concat_batches(held) if len(held) > 1 else batch
            held, held_bytes = [], 0
            yield batch
    if held:
        yield pa.concat_batches(held)


def slice_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """The same rows, in batches with about ``max_bytes`` in the named column at most."""
    for batch in _coalesce_batches(batches, 2 * max_bytes):
        for start, end in slice_bounds(batch[column], max_bytes):
            yield batch[start:end]


def apply_arrow_udf(
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """A column computed from slices of ``columns``, of which the first holds the strings that take the room."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for start, end in slice_bounds(arrays[0], max_bytes):
                yield function(*[array[start:end] for array in arrays])
        _release_memory()

    evaluate.__name__ = function.__name__
    _ship_package_to_workers()
    return arrow_udf(evaluate, result_type)(struct(*columns))


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Turn each partition into batches of other rows, given as columns by name. Columns left out are null."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Batches) -> Batches:
        for columns in function(batches):
            batch = pa.record_batch(columns)
            if batch.num_rows:
                filled = [
                    batch[name] if name in columns else pa.nulls(batch.num_rows)
                    for name in fields.names
                ]
                yield pa.record_batch(filled, fields.names).cast(fields)
        _release_memory()

    evaluate.__name__ = function.__name__
    _ship_package_to_workers()
    return rows.mapInArrow(evaluate, schema)


def balanced_key_count(spark: SparkSession, at_least: int) -> int:
    """The smallest such number of keys of which :func:`map_groups` gives every task equally many."""
    partitions = get_shuffle_partitions(spark)
    return -(-at_least // partitions) * partitions


def salted_key(rows: DataFrame, key: str, n_keys: int, lane: Column) -> Column:
    """A key of its own for each ``lane`` of the keys below ``n_keys``, which puts a key's lanes in different tasks."""
    return col(key) + lane * (balanced_key_count(rows.sparkSession, n_keys) + 1)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[Batches], Iterable[dict]],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Like :func:`map_batches`, but for each value of an integer ``key``, with its rows streamed in ``order``.

    Consecutive keys go to consecutive partitions, which fills them more evenly than hashing does.
    """

    def runs(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys).tolist()):
                yield keys[start], batch[start:end]

    def evaluate(batches: Batches) -> Iterator[dict]:
        for _, group in groupby(runs(batches), itemgetter(0)):
            yield from function(map(itemgetter(1), group))

    evaluate.__name__ = function.__name__
    partitions = get_shuffle_partitions(rows.sparkSession)
    dealt = rows.repartitionById(partitions, pmod(key, lit(partitions)).cast("int"))
    return map_batches(dealt.sortWithinPartitions(key, *order), evaluate, schema)


def map_cogroups(
    table: DataFrame,
    stream: DataFrame,
    key: str,
    function: Callable[[pa.Table, Batches], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """For each ``key``, give ``function`` its rows of ``table`` whole and its rows of ``stream`` in batches.

    Only the table's share of a key has to fit in memory. It may have no rows.
    """
    held_columns = table.columns
    streamed_columns = stream.columns

    def evaluate(batches: Batches) -> Iterable[dict]:
        held = []
        for batch in batches:
            n_held = batch["streamed"].false_count
            held.append(batch[:n_held].select(held_columns))
            if n_held < batch.num_rows:
                break

        def streamed() -> Batches:
            if n_held < batch.num_rows:
                yield batch[n_held:].select(streamed_columns)
            yield from (later.select(streamed_columns) for later in batches)

        return function(pa.Table.from_batches(held), streamed())

    evaluate.__name__ = function.__name__
    both = table.withColumn("streamed", lit(False)).unionByName(
        stream.withColumn("streamed", lit(True)), allowMissingColumns=True
    )
    return map_groups(both, key, evaluate, schema, order=["streamed"])
