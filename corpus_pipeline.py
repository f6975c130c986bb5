"""Build training shards from raw documents: language ID, near-dedup, decontamination, mixing and sharding.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds ``documents.parquet`` and ``benchmark.parquet``.
Every stage preserves its input columns, and the last adds ``shard`` and ``slot``. Nulls, duplicate rows and empty
tables are handled as documented by the underlying operators.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cupel.llm.decontamination import drop_contaminated
from cupel.llm.language import fit_language_model
from cupel.llm.minhash import MinHashConfig, drop_near_duplicates
from cupel.llm.mixing import cyclic_weights, plan_mix, word_count
from cupel.llm.queries import SHARDS, WEIGHT_CYCLE
from cupel.llm.sharding import assign_shards, write_shards
from cupel.operators.frames import materialize
from cupel.session import build_session
from cupel.sources.datasets import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the labelled rows.

    Rows are not dropped for a missing or incorrect label, and labels are left unchanged.
    """
    return fit_language_model(docs).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% similarity on five-word shingles), and all rows without words."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3 (null source last), preserving the total word count.

    Each row appears 0 to 3 times.
    """
    return plan_mix(docs, cyclic_weights(docs, WEIGHT_CYCLE), word_count("text")).apply(
        docs
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a slot in one of 16 shards stratified to match the overall mix."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data_dir), arguments.output_dir)
