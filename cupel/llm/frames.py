"""DataFrame helpers for the text operators, all implemented in plain Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from cupel.functions.columns import column
from cupel.operators.frames import MaterializedFrame, materialize

# Join sides with a few short columns are broadcast up to this many rows. Larger ones are shuffled, and since they
# are read from a materialized table, Spark can split skewed partitions.
MAX_BROADCAST_ROWS = 500_000
SHORT_ROW_BYTES = 64


def store(df: DataFrame, counting: Column | None = None) -> MaterializedFrame:
    """Materialize ``df`` to the shared directory, counting its rows or summing ``counting`` in the same pass."""
    observation = Observation()
    total = (
        count("*")
        if counting is None
        else coalesce(F.sum(counting.cast("long")), lit(0))
    )
    materialized = materialize(df.observe(observation, total.alias("total")))
    return MaterializedFrame(materialized, observation.get["total"])


def store_wide(df: DataFrame, extra_bytes: Column) -> MaterializedFrame:
    """Like ``store``, but count each variable-length row as the equivalent number of short rows."""
    return store(df, counting=1 + floor(extra_bytes / SHORT_ROW_BYTES))


def join_side(materialized: MaterializedFrame) -> DataFrame:
    return materialized.join_side(MAX_BROADCAST_ROWS)


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with the working columns."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_columns.items()),
    )


def unpack_columns(packed: DataFrame, **added: Column) -> DataFrame:
    """Restore the packed columns and append the ``added`` ones, which replace any columns of the same name."""
    packed_names = packed.schema["row"].dataType.names
    added_names = {name.lower() for name in added}
    retained_columns = (
        col("row")[name].alias(name)
        for name in packed_names
        if name.lower() not in added_names
    )
    # Use two projections. In a single one, a name inside a lambda would resolve to the caller's column of that name.
    computed = packed.select(
        "row", *(value.alias(f"added_{i}") for i, value in enumerate(added.values()))
    )
    return computed.select(
        *retained_columns,
        *(col(f"added_{i}").alias(name) for i, name in enumerate(added)),
    )


def document_key() -> Column:
    """Return a null-safe document join key that distinguishes different texts with the same id."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns that Spark can hash, for use as a deterministic tiebreaker."""
    return xxhash64(
        *(
            column(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return struct(col("source").alias("source"))


def seeded_uniform(seed: int, salt: str, value: Column) -> Column:
    """Hash each value to a deterministic uniform number in [0, 1). Different salts give independent draws."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), value), 11) / float(
        1 << 53
    )


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, exact for all longs."""
    return call_function("div", dividend, lit(divisor))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_offsets(
    bucket_counts: DataFrame, order_col: str, *group_cols: str
) -> DataFrame:
    """Add each bucket's exclusive running sum of ``count`` (``before``) and its group's ``total``."""
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    running_total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return bucket_counts.withColumns(
        {"before": running_total - col("count"), "total": total}
    )


def with_positions(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add a zero-based global ``position`` by ``sort_key``, which must be unique. Each task numbers one range partition."""
    sorted_df = df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
    materialized = materialize(
        pack_columns(
            sorted_df, part=spark_partition_id(), serial=monotonically_increasing_id()
        )
    )
    partition_stats = materialized.groupBy("part").agg(
        count("*").alias("count"), F.min("serial").alias("first")
    )
    joined = materialized.join(
        broadcast(with_offsets(partition_stats, "part")), "part"
    )  # One row per shuffle partition.
    return unpack_columns(joined, position=col("before") + col("serial") - col("first"))
