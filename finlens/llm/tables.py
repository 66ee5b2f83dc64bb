"""Intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.session import work_dir


#: Bits of a map of hashes; with more hashes it becomes less selective, not wrong.
MAP_BITS = 1 << 26

#: With this setting Spark deletes a query's shuffle files when the query ends, not when its plan is garbage-collected.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the written copy.

    Later steps share one computation, and a lost executor costs a reread
    instead of the whole lineage. The shuffle files behind it are freed at
    once, so a chain of written tables needs the disk of its largest step.
    """
    path, conf = f"{work_dir(df.sparkSession, name)}/table", df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(large: DataFrame, small: DataFrame, key: str, how: str = "inner", most: int = 500_000) -> DataFrame:
    """Join on ``key`` without moving ``large`` if ``small`` has at most ``most`` rows, else by shuffling both.

    The rows are counted on a written copy; the result is the same either way.
    """
    small = written(small, "join_side")
    return large.join(F.broadcast(small) if small.count() <= most else small, key, how)


def dense_array(values: DataFrame, size: int, kind: type) -> np.ndarray:
    """An array of ``size`` numbers from rows (at int, value); they reach the driver as packed bytes, a few per number."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, value = batch.column("at").to_numpy(), batch.column("value").to_numpy().astype(kind)
            yield pa.RecordBatch.from_arrays([pa.array([at.tobytes()], pa.binary()), pa.array([value.tobytes()], pa.binary())], names=["at", "value"])

    out = np.zeros(size, kind)
    for row in values.mapInArrow(pack, "at binary, value binary").toLocalIterator():
        out[np.frombuffer(row["at"], np.int32)] = np.frombuffer(row["value"], kind)
    return out


def map_of(hashes: DataFrame) -> np.ndarray:
    """A bit for each of the 64-bit hashes in the only column of ``hashes``; see ``in_map``."""
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit(MAP_BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    return dense_array(hashes.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("value")), MAP_BITS // 64, np.int64).view(np.uint8)


def in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit in a map; all that were put in have, and a few others."""
    place = (hashes & np.uint64(MAP_BITS - 1)).astype(np.int64)
    return ((bits[place >> 3] >> (place & 7)) & 1).astype(bool)
