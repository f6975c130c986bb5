"""Feature preparation from silver for the fraud model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from cupel.functions.columns import failed_rule_names
from cupel.model.features import FEATURES, ModelData, Scaler, range_rules
from cupel.operators.frames import local_frame, union_all
from cupel.queries import sql_parts as sql
from cupel.sources.datasets import create_empty_lake, read_table


def read_model_data(spark: SparkSession, data_dir: str) -> ModelData:
    return ModelData(read_table(spark, data_dir, "silver_txns"))


def valid_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each silver row's failed range checks, which exclude it from the model."""
    validated_df = read_table(spark, data_dir, "silver_txns").withColumn(
        "broken_rules", failed_rule_names(range_rules())
    )
    return validated_df.select(
        "trans_num", isnull("broken_rules").alias("is_valid"), "broken_rules"
    )


RANGE_VIOLATIONS_SQL = """
    SELECT trans_num, broken = '' AS is_valid, nullif(broken, '') AS broken_rules
    FROM (SELECT trans_num, concat_ws(',',
              if(amt > 0 AND NOT isnan(amt), NULL, 'amt'),
              if(abs(lat) <= 90, NULL, 'lat'), if(abs("long") <= 180, NULL, 'long'),
              if(abs(merch_lat) <= 90, NULL, 'merch_lat'), if(abs(merch_long) <= 180, NULL, 'merch_long'),
              if(unix_time > 0, NULL, 'unix_time')) AS broken
          FROM silver_txns)"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly the earliest 80% of the usable rows to training and the rest to validation."""
    data = read_model_data(spark, data_dir)
    return data.rows.select("trans_num", "event_ts", data.split_name())


SPLIT_SQL = f"SELECT trans_num, event_ts, if(trains, 'train', 'validation') AS split_name FROM {sql.SPLIT}"


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and fraud counts per split, and the positive class weight that offsets the class imbalance."""
    counts = read_model_data(spark, data_dir).counts
    schema = "train_rows bigint, train_frauds bigint, val_rows bigint, val_frauds bigint, pos_weight double"
    return local_frame(spark, [(*counts, counts.pos_weight)], schema)


CLASS_WEIGHT_SQL = f"""
    SELECT count(*) FILTER (trains) AS train_rows, count(*) FILTER (trains AND is_fraud = 1) AS train_frauds,
           count(*) FILTER (NOT trains) AS val_rows, count(*) FILTER (NOT trains AND is_fraud = 1) AS val_frauds,
           {sql.POS_WEIGHT} AS pos_weight
    FROM {sql.SPLIT}"""


def scaler_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store scalers fitted on all usable rows and on training rows; the difference shows the former's data leakage."""
    data = read_model_data(spark, data_dir)
    scalers = {"all": data.scaler, "train": Scaler.fit(data.training)}
    scalers_df = union_all(
        scaler.as_frame(spark).select(lit(name).alias("fit_on"), "*")
        for name, scaler in scalers.items()
    )
    return (
        create_empty_lake(spark)
        .table("scalers")
        .overwrite(scalers_df.coalesce(1))
        .drop("feature_no")
    )


SCALERS_SQL = f"""
    SELECT fit_on, feature, count(*) AS row_count, avg(value) AS mean_value,
           if(min(value) = max(value), 1, stddev_pop(value)) AS scale_value
    FROM (SELECT fit_on, unnest({list(FEATURES)}) AS feature, unnest(x) AS value
          FROM (SELECT x, unnest(if(trains, ['all', 'train'], ['all'])) AS fit_on FROM {sql.SPLIT}))
    GROUP BY fit_on, feature"""


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the standardized, weighted training and validation sets along with their scaler."""
    data = read_model_data(spark, data_dir)
    lake = create_empty_lake(spark)
    train_table = lake.table("training_set")
    val_table = lake.table("validation_set")
    staged_train, staged_val = train_table.stage_split(
        data.feature_table(), col("split_name") == "train", val_table
    )
    lake.table("scaler").overwrite(data.scaler.as_frame(spark).coalesce(1))
    train_table.append_draft(staged_train)
    val_table.append_draft(staged_val)
    return train_table.read().union(val_table.read())


_STANDARDIZED = ", ".join(
    f"(x[{feature_no}] - (SELECT mean_value FROM scaler WHERE feature = '{name}'))"
    f" / (SELECT scale_value FROM scaler WHERE feature = '{name}') AS z_{name}"
    for feature_no, name in enumerate(FEATURES, 1)
)

FEATURE_TABLE_SQL = f"""
    WITH scaler AS (SELECT * FROM ({SCALERS_SQL}) WHERE fit_on = 'all')
    SELECT trans_num, if(trains, 'train', 'validation') AS split_name, is_fraud,
           if(is_fraud = 0, 1, {sql.POS_WEIGHT}) AS row_weight, {_STANDARDIZED}
    FROM {sql.SPLIT}"""
