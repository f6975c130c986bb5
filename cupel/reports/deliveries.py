"""Exact data profiles per delivery. A delivery is the set of rows that share an ``ingestion_ts``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    inline,
    lit,
    pmod,
    struct,
    trim,
    xxhash64,
    zeroifnull,
)

from cupel.functions.columns import column, count_weighted
from cupel.operators.frames import union_all
from cupel.sources.landing import INGESTION_TS, SOURCE_FILE

# Number of salt buckets per key and delivery, used to reduce join skew.
SALT_BUCKETS = 256


def profile_columns(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, blank and distinct values per delivery and column in a single scan."""
    dtypes = dict(bronze.dtypes)
    distinct_dtypes = list(dict.fromkeys(dtypes[name] for name in columns))

    def build_struct(column_index: int, name: str) -> Column:
        """Build a struct for unpivoting, with one field per data type so that numbers still compare numerically."""
        values = (
            column(name) if dtype == dtypes[name] else lit(None).cast(dtype)
            for dtype in distinct_dtypes
        )
        is_blank = (
            trim(column(name)).eqNullSafe("")
            if dtypes[name] == "string"
            else lit(False)
        )
        return struct(
            lit(column_index).alias("number"),
            column(name).isNull().alias("is_null"),
            is_blank.alias("is_blank"),
            *(
                value.alias(f"slot_{type_index}")
                for type_index, value in enumerate(values)
            ),
        )

    unpivoted_df = bronze.select(
        INGESTION_TS,
        inline(array(*(build_struct(*item) for item in enumerate(columns)))),
    )
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .agg(count("*").alias("rows"))
        .groupBy(INGESTION_TS, lit(list(columns))[col("number")].alias("column_name"))
        .agg(
            F.sum("rows").alias("row_count"),
            count_weighted(col("is_null"), "rows").alias("null_count"),
            count_weighted(col("is_blank"), "rows").alias("blank_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
        .withColumn("null_share", col("null_count") / col("row_count"))
    )


def profile_duplicates(bronze: DataFrame, key: str) -> DataFrame:
    """Profile exact duplicate rows and repeated, conflicting and resent keys per delivery.

    Each aggregation rolls up the previous one, so the window only processes one row per key and delivery.
    """
    compared_columns = [column(name) for name in bronze.columns if name != SOURCE_FILE]
    has_key = column(key).isNotNull()
    return (
        bronze.groupBy(*compared_columns)
        .agg(count("*").alias("_copies"))
        .groupBy(INGESTION_TS, column(key))
        .agg(F.sum("_copies").alias("_rows"), count("*").alias("_versions"))
        .withColumn(
            "_first_sent", F.min(INGESTION_TS).over(Window.partitionBy(column(key)))
        )
        .groupBy(INGESTION_TS)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_versions").alias("distinct_rows"),
            count_if(has_key).alias("key_count"),
            count_if(has_key & (col("_rows") > 1)).alias("repeated_keys"),
            count_if(has_key & (col("_versions") > 1)).alias("conflicting_keys"),
            count_if(has_key & (col("_first_sent") < col(INGESTION_TS))).alias(
                "resent_keys"
            ),
        )
    )


def profile_lateness(bronze: DataFrame, key: str, time_column: str) -> DataFrame:
    """Count total and out-of-order rows per delivery and age in days."""
    arrivals = bronze.select(
        column(key).alias("key"), INGESTION_TS, column(time_column).alias("time")
    )
    age_days = datediff(col(INGESTION_TS).cast("date"), col("time").cast("date"))
    return (
        union_all(
            [
                arrivals.withColumn("arrived", lit(1)),
                _find_out_of_order_arrivals(arrivals),
            ]
        )
        .groupBy(INGESTION_TS, age_days.alias("age_days"))
        .agg(
            F.sum("arrived").alias("row_count"),
            zeroifnull(F.sum("copies")).alias("out_of_order_rows"),
        )
    )


def _find_out_of_order_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return distinct arrivals whose key had a later event time in an earlier delivery, counted in ``copies``.

    The latest prior event time is computed on a few pre-aggregated rows per key and delivery, then joined back.
    The join is salted by a hash of the row's event time, and the lookup side only holds the salts that occur for
    each key, so hot keys are spread across partitions at no extra cost for other keys.
    """
    versions = (
        arrivals.dropna(subset=["key", "time"])
        .groupBy("key", INGESTION_TS, "time")
        .agg(count("*").alias("copies"))
        .withColumn("salt", pmod(xxhash64("time"), lit(SALT_BUCKETS)).cast("smallint"))
    )
    earlier_deliveries = (
        Window.partitionBy("key")
        .orderBy("delivery_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_max_times = (
        versions.groupBy("key", INGESTION_TS, "salt")
        .agg(F.min("time").alias("earliest"), F.max("time").alias("latest"))
        .withColumn(
            "delivery_no",
            dense_rank().over(Window.partitionBy("key").orderBy(INGESTION_TS)),
        )
        .withColumn("known_before", F.max("latest").over(earlier_deliveries))
        .filter(col("known_before") > col("earliest"))
        .select("key", INGESTION_TS, "salt", "known_before")
    )
    return versions.join(prior_max_times, ["key", INGESTION_TS, "salt"]).filter(
        col("known_before") > col("time")
    )
