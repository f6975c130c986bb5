"""Upsert whole rows into a stored table by key.

A join on only the key columns finds the partitions that contain updated rows. Those partitions, and any that
receive new rows, are rewritten with an anti-join and a union; the rest are left untouched. Both sides have one row
per key, so none of the joins can be skewed.

Small files are compacted together with the incoming rows into new files. Rows from a large file stay together:
they go straight from the scan to the writer, or through one shuffle if there are too many updates to broadcast.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from cupel.errors import JobError
from cupel.functions.columns import all_of, all_not_null, column
from cupel.operators.frames import MaterializedFrame, union_all
from cupel.sources.catalog import PART, TableVersion
from cupel.sources.schemas import conform_to_schema, is_read_compatible, evolve_schema
from cupel.sources.tables import (
    StagedWrite,
    Table,
    compaction_threshold_bytes,
    rebalance_by_partition,
    part_name,
    stored_partition,
)

# DataFrame aliases that merge conditions use to refer to the two sides of a match.
STORED, INCOMING = "stored", "incoming"

# A batch's keys are broadcast if its staged size is within the byte limit. For a larger batch, only the keys
# that update a row are broadcast, and only up to the row limit.
MAX_BROADCAST_BATCH_BYTES = 4 << 20
MAX_BROADCAST_REPLACED = 1_000_000
# Files are assigned to tasks by hash, so extra tasks reduce collisions.
_TASKS_PER_FILE = 4

# Temporary columns: a hash of a stored row's file path, and a struct of all key columns.
_FILE, _KEY = f"{PART}_file", f"{PART}_key"

# Length of the YYYY-MM-DD prefix that identifies each period.
_PERIOD_LENGTHS = {"year": 4, "month": 7, "day": 10}


@dataclass(frozen=True, eq=False)
class MatchRule:
    """The conditions under which an incoming row matches a stored row and updates it.

    By default, a null key never matches, so its row is always inserted, and a matched row is always updated.
    """

    keys: Sequence[str]
    replaces: Column | None = None
    null_keys_match: Column | None = None

    def matches(self) -> Column:
        key_pairs = [(column(key, STORED), column(key, INCOMING)) for key in self.keys]
        if self.null_keys_match is None:
            return all_of(stored == incoming for stored, incoming in key_pairs)
        keys_equal = all_of(
            stored.eqNullSafe(incoming) for stored, incoming in key_pairs
        )
        return keys_equal & (all_not_null(self.keys, STORED) | self.null_keys_match)

    def incoming_wins(self) -> Column:
        return (
            lit(True) if self.replaces is None else coalesce(self.replaces, lit(False))
        )


@dataclass(frozen=True, eq=False)
class Merge:
    """The result of an upsert against table version ``base``. ``draft`` is None if nothing changes.

    ``changed`` holds the rows written and the rows they replace; it is None for the initial load.
    ``updated`` and ``protected`` count the matched stored rows that were replaced and left unchanged, respectively.
    """

    base: int
    draft: StagedWrite | None
    changed: DataFrame | None = None
    updated: int = 0
    protected: int = 0


def period_of(time_col: str, period: str = "month") -> Column:
    """Build a year, month or day partition expression. Use a timestamp that corrections rarely change."""
    date_str = column(time_col).cast("date").cast("string")
    return coalesce(substring(date_str, 1, _PERIOD_LENGTHS[period]), lit("undated"))


def not_older(time_col: str) -> Column:
    """Build a ``replaces`` condition that rejects rows older than the stored row. Null is treated as oldest."""
    stored_ts = column(time_col, STORED)
    incoming_ts = column(time_col, INCOMING)
    return stored_ts.isNull() | (incoming_ts >= stored_ts)


def upsert(table: Table, batch: DataFrame, rule: MatchRule, part: Column) -> Merge:
    """Merge a batch with one row per key into the table, creating it and adding or widening columns as needed."""
    staged, merge = stage_batch(table, batch, part), None

    def stage_merge(base: TableVersion | None) -> StagedWrite | None:
        nonlocal merge
        merge = prepare_merge(table, base, staged, rule, part)
        return merge.draft

    table.publish(stage_merge)
    return merge


def insert_missing(table: Table, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the rows whose key is not in the table, using null-safe equality, and return them as stored."""
    join_condition = MatchRule(keys, null_keys_match=lit(True)).matches()
    new_parts = []

    def stage_inserts(base: TableVersion | None) -> StagedWrite:
        stored = table.read(base) if base else batch.limit(0)
        schema = evolve_schema(stored.schema, batch.schema)
        if not is_read_compatible(stored.schema, schema):
            raise JobError("rows that are only inserted cannot widen a column")
        staged = table.stage(
            conform_to_schema(batch, schema)
            .alias(INCOMING)
            .join(stored.alias(STORED), join_condition, "left_anti")
        )
        new_parts[:] = map(part_name, staged.parts())
        return replace(staged, schema=schema)

    return table.read(table.publish(stage_inserts), new_parts)


def stage_batch(table: Table, batch: DataFrame, part: Column) -> StagedWrite:
    """Stage a batch so it is computed only once. An initial load is partitioned so it can be published as is."""
    return table.stage(
        batch, None if (version := table.current()) and version.parts else part
    )


def prepare_merge(
    table: Table,
    base: TableVersion | None,
    staged: StagedWrite,
    rule: MatchRule,
    part: Column,
) -> Merge:
    """Merge a staged batch into ``base`` and stage the result for the caller to publish."""
    schema = evolve_schema(base.schema, staged.schema) if base else staged.schema
    if not (base and base.parts) and is_read_compatible(staged.schema, schema):
        return Merge(base.number if base else 0, replace(staged, schema=schema))
    batch_df = conform_to_schema(table.read_draft(staged), schema).select(
        *map(column, schema.names)
    )

    def read_stored(
        parts: Sequence[str], file_filter: Column | None = None
    ) -> DataFrame:
        df = table.read(base, parts)
        location_cols = {PART: lit(""), _FILE: lit(0)}
        if parts:
            df = df if file_filter is None else df.filter(file_filter)
            location_cols = {
                PART: stored_partition(),
                _FILE: F.hash("_metadata.file_path"),
            }
        return conform_to_schema(df.withColumns(location_cols), schema).alias(STORED)

    incoming_df = batch_df.withColumn(PART, part).alias(INCOMING)
    should_update = rule.incoming_wins()
    is_small_batch = staged.folder.size() <= MAX_BROADCAST_BATCH_BYTES
    join_side = broadcast(incoming_df) if is_small_batch else incoming_df.hint("merge")
    matches_df = _matches(read_stored(list(base.parts)), join_side, rule)
    if not is_small_batch:
        # Write the matches next to the staged batch so the join runs once and both are cleaned up together.
        matches_path = str(staged.folder / f"matches-{base.number}")
        matches_df.write.parquet(matches_path)
        matches_df = table.spark.read.schema(matches_df.schema).parquet(matches_path)
    counts = _count_merge_outcomes(matches_df, incoming_df, rule)
    updated = counts["updated"]
    protected = counts["protected"]
    upserted = counts["offered"] - counts["refused"]

    upserts_df = (
        incoming_df.join(
            read_stored(list(protected)), rule.matches() & ~should_update, "left_anti"
        )
        if protected
        else incoming_df
    )
    is_replaced = rule.matches() & should_update
    changed_df = union_all(
        [
            upserts_df,
            read_stored(list(updated)).join(incoming_df, is_replaced, "left_semi"),
        ]
    ).drop(PART, _FILE)
    merge = Merge(base.number, None, changed_df, updated.total(), protected.total())
    if not upserted:
        return merge

    types_changed = not is_read_compatible(base.schema, schema)
    affected_parts = [
        name
        for name in base.parts
        if types_changed or name in updated or name in upserted
    ]
    if not is_small_batch:
        join_side = MaterializedFrame(
            _find_updates(incoming_df, matches_df, rule), merge.updated
        ).join_side(MAX_BROADCAST_REPLACED)

    def assign_partitions(df: DataFrame) -> DataFrame:
        # Retained rows may change partition only in a full rewrite, such as when a table is first partitioned.
        return (
            df.withColumn(PART, part) if len(affected_parts) == len(base.parts) else df
        ).drop(_FILE)

    # A partition with no incoming rows may still need to be split, so none of its files are treated as large.
    threshold = compaction_threshold_bytes(table.spark)
    large_parts = [
        name
        for name in affected_parts
        if name in counts["offered"] and base.parts[name].size() >= threshold
    ]
    is_large_file = (col("_metadata.file_size") >= threshold) & stored_partition().isin(
        large_parts
    )
    to_compact_df = read_stored(
        affected_parts, ~is_large_file if large_parts else None
    ).join(join_side, is_replaced, "left_anti")
    output_df = rebalance_by_partition(
        assign_partitions(union_all([upserts_df, to_compact_df]))
    )
    if large_parts:
        if is_small_batch or merge.updated <= MAX_BROADCAST_REPLACED:
            retained_df = read_stored(large_parts, is_large_file).join(
                join_side, is_replaced, "left_anti"
            )
        else:
            retained_df = _retained_rows_by_file(
                read_stored(large_parts, is_large_file), join_side, is_replaced
            )
        output_df = output_df.unionByName(assign_partitions(retained_df))
    staged_output = table.stage_partitions(output_df)
    for name in affected_parts:
        if not (partition_dir := staged_output.folder / f"{PART}={name}").exists():
            partition_dir.make_new_folder()
    return replace(merge, draft=staged_output)


def _incoming_key(rule: MatchRule) -> Column:
    return struct(*(column(key, INCOMING) for key in rule.keys))


def _matches(stored: DataFrame, incoming_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each match's key, both partitions, stored file and whether the update applies (``wins``)."""
    partition_cols = (
        column(PART, side).alias(f"{side}_part") for side in (STORED, INCOMING)
    )
    joined_df = stored.join(incoming_df, rule.matches())
    return joined_df.select(
        _incoming_key(rule).alias(_KEY),
        *partition_cols,
        _FILE,
        rule.incoming_wins().alias("wins"),
    )


def _find_updates(
    incoming_df: DataFrame, matches_df: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the incoming rows that update stored rows, each with the list of files containing those rows."""
    files_df = (
        matches_df.filter("wins").groupBy(_KEY).agg(collect_set(_FILE).alias(_FILE))
    )
    return (
        incoming_df.join(files_df.hint("merge"), _incoming_key(rule) == col(_KEY))
        .drop(_KEY)
        .alias(INCOMING)
    )


def _retained_rows_by_file(
    stored: DataFrame, replacing: DataFrame, is_replaced: Column
) -> DataFrame:
    """Return the stored rows that are not replaced, partitioned by file so the write needs no second shuffle.

    Uses an outer join because Spark would push an anti-join below the shuffle and add another shuffle by key.
    """
    num_tasks = _TASKS_PER_FILE * len(stored.inputFiles())
    stored = stored.repartitionById(num_tasks, col(_FILE)).alias(STORED)
    replacing = (
        replacing.withColumn(_FILE, explode(_FILE))
        .repartitionById(num_tasks, col(_FILE))
        .alias(INCOMING)
    )
    same_file = column(_FILE, STORED) == column(_FILE, INCOMING)
    joined_df = stored.join(
        replacing.hint("shuffle_hash"), same_file & is_replaced, "left"
    )
    return joined_df.filter(column(_FILE, INCOMING).isNull()).select(f"{STORED}.*")


def _count_merge_outcomes(
    matches_df: DataFrame, incoming_df: DataFrame, rule: MatchRule
) -> dict[str, Counter]:
    """Count stored rows (``updated``, ``protected``) and incoming rows (``offered``, ``refused``) per partition."""
    null_key = lit(None).cast("long")

    def build_outcome(name: str, side: str, key: Column = null_key) -> Column:
        return struct(
            lit(name).alias("fate"), col(f"{side}_part").alias(PART), key.alias("key")
        )

    # A rejected incoming row with a null key may match several stored rows, but must be counted only once.
    rejected = build_outcome("refused", INCOMING, xxhash64(_KEY))
    on_update = array(build_outcome("updated", STORED))
    on_reject = array(build_outcome("protected", STORED), rejected)
    outcomes_df = matches_df.select(
        inline(when(col("wins"), on_update).otherwise(on_reject))
    )
    row_count = count_if(isnull("key")) + (
        0 if rule.replaces is None else count_distinct("key")
    )
    counts_df = (
        outcomes_df.union(incoming_df.select(lit("offered"), PART, null_key))
        .groupBy("fate", PART)
        .agg(row_count)
    )
    counts = defaultdict(Counter)
    for outcome, part, count in counts_df.collect():
        counts[outcome][part] = count
    return counts
