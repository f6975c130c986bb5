"""Predefined ``(spark, data_dir)`` jobs over the ``documents`` and ``benchmark`` tables.

Each job returns one row per document. Most replace lists with digests so that runs are easy to compare.
Where all or part of a result can be expressed in plain SQL, a DuckDB reference query follows the job.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cupel.llm.credentials import RULES, find_secrets
from cupel.llm.decontamination import contamination_report
from cupel.llm.language import fit_language_model
from cupel.llm.lines import remove_repeated_lines
from cupel.llm.minhash import MinHashConfig, near_duplicate_groups
from cupel.llm.mixing import cyclic_weights, plan_mix, word_count
from cupel.llm.sharding import assign_shards
from cupel.operators.frames import materialize, ensure_parallelism
from cupel.sources.datasets import read_table

SHARDS = 16
WEIGHT_CYCLE = (1, 2, 3)

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count and report each one's byte size, including a separator."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    law_col = lit("rows").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "source",
    )


DOCUMENT_BYTES_SQL = (
    "SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents"
)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return model.predict(
        ensure_parallelism(docs.select("doc_id", "held_out", "text"), "doc_id")
    ).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), probes AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[place:place + 9], ' ') AS run
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(place) WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM probes) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM runs JOIN probes USING (run)) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def linked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind, a digest of the strong findings, and all spans.

    The span of a strong finding covers the whole match, so for an assignment it includes the variable name.
    """
    findings = col("findings")
    kinds = lit([rule.kind for rule in RULES])

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(findings, lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def to_span(finding: Column) -> Column:
        start = when(finding.strong, finding.match_start).otherwise(finding.start)
        text = concat_ws(":", finding.kind, start, finding.end)
        return struct(
            start.alias("start"),
            array_position(kinds, finding.kind).alias("rule"),
            text.alias("text"),
        )

    def format_spans(selected_findings: Column) -> Column:
        return array_join(
            sort_array(transform(selected_findings, to_span))["text"], ","
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter(findings, lambda finding: finding.strong)), 256
        ).alias("base_sha256"),
        format_spans(findings).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling 1, 2, 3 and upsampling capped at 3x."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed_docs = plan_mix(
        doc_sizes, cyclic_weights(doc_sizes, WEIGHT_CYCLE), col("size")
    ).with_copies(doc_sizes)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, (row_number() OVER (ORDER BY source) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT (3 * sum(source_size) OVER roomier - 2 * sum(source_size) OVER ()) / sum(weight) OVER roomier AS level
    FROM sources WINDOW roomier AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHashConfig(shingle_words=3, threshold=0.85),
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[n:n + 2], ' ')
                                  FOR n IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM sets UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and count the lines removed from each document."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
