"""Mix sources to target weights by hash-based sampling, using histograms to find thresholds without sorting documents.

Each document gets a sampling hash (``draw``) from its id. A source is repeated for as many full epochs as fit its
target, plus a partial epoch of the documents whose hash is below a threshold. Sampling is monotonic in the budget,
so each mix is a superset of all smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from cupel.llm.frames import (
    join_side,
    pack_columns,
    int_div,
    source_key,
    store,
    unpack_columns,
    with_positions,
)
from cupel.operators.frames import MaterializedFrame, materialize, union_all

DRAW_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin for trial mixes, with sources in code point order and nulls last."""
    sources = with_positions(
        docs.select("source").distinct(), col("source").asc_nulls_last()
    )
    return sources.select(
        "source",
        lit(list(cycle))[(col("position") % len(cycle)).cast("int")].alias("weight"),
    )


@dataclass(frozen=True)
class MixPlan:
    """Per-source epoch counts and sampling thresholds for each planned budget, applied as a filter on documents."""

    thresholds: MaterializedFrame
    shares: tuple[float, ...]
    max_epochs: int
    seed: int

    def with_copies(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Add each row's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``."""
        joined = self._joined(docs, share)
        return unpack_columns(
            joined,
            source_size=col("source_size"),
            target=col("target"),
            copies=self._copies(),
        )

    def apply(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the mixed corpus, with each row repeated as many times as it is sampled."""
        return unpack_columns(
            self._joined(docs, share).withColumn(
                "copy", explode(array_repeat(lit(0), self._copies()))
            )
        )

    def _joined(self, docs: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(
                f"the mix was planned for the shares {self.shares}, not for {share}"
            )
        thresholds = join_side(self.thresholds).filter(col("share") == share)
        return pack_columns(
            docs, stratum=source_key(), draw=_sampling_hash(self.seed)
        ).join(thresholds, "stratum", "left")

    def _copies(self) -> Column:
        copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
        return least(coalesce(copies, lit(0)), lit(self.max_epochs)).cast("int")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Compute sampling thresholds that split a token budget across sources by weight, for several budgets at once.

    ``weights`` has the columns ``source`` and ``weight``. ``size`` is a document's token count, and each value in
    ``shares`` is a budget relative to the total token count. A source's target is capped at ``max_epochs`` times
    its size, and the excess is redistributed to the other sources by weight. The sampled token count differs from
    the target by at most half a token plus half the size of the document at the threshold.

    Null is treated as a separate source. Sources without tokens or without a positive weight are excluded; duplicate
    weight rows are summed. A null or negative size counts as 0, and such a document is sampled like any other.
    Rows with the same id, including a null id, are sampled together. Empty input gives an empty mix, and applying
    a mix leaves all columns unchanged.
    """
    if max_epochs < 1 or not shares or min(shares) < 0:
        raise ValueError(
            "a mix needs at least one epoch and one share, and no share may be negative"
        )
    shares = tuple(dict.fromkeys(map(float, shares)))
    tokens = greatest(size.cast("long"), lit(0))
    hashed_docs = materialize(
        docs.select(
            source_key().alias("stratum"),
            _sampling_hash(seed).alias("draw"),
            tokens.alias("tokens"),
        )
    )
    source_weights = weights.select(
        source_key().alias("stratum"), col("weight").cast("double")
    )
    sources = materialize(
        union_all([hashed_docs, source_weights])
        .groupBy("stratum")
        .agg(
            F.sum("tokens").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter(isnotnull("source_size"))
    )
    targets = union_all(
        _allocate_token_budget(sources, share, max_epochs) for share in shares
    )
    target_tokens = F.round("target").cast("long")
    source_tokens = nullif(col("source_size"), lit(0))
    targets = targets.withColumns(
        {
            "epochs": int_div(target_tokens, source_tokens),
            "missing": target_tokens % source_tokens,
        }
    )
    thresholds = targets.drop("missing").join(
        _find_sampling_thresholds(hashed_docs, targets), ["share", "stratum"], "left"
    )
    return MixPlan(store(thresholds), shares, max_epochs, seed)


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(f"mix:{seed}"), "doc_id"), 64 - DRAW_BITS)


def _allocate_token_budget(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the tokens per unit weight until uncapped sources use the remaining budget."""
    size = col("source_size")
    weight = col("weight")
    token_cap = size * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap <= weight * tokens_per_weight
        remaining_budget = F.sum(size) * share - F.sum(
            when(is_capped, token_cap).otherwise(0.0)
        )
        next_tokens_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            target = least(token_cap, weight * tokens_per_weight).alias("target")
            return sources.select(lit(share).alias("share"), "stratum", size, target)
        tokens_per_weight = next_tokens_per_weight


def _find_sampling_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find, for each share and source, the hash threshold that samples the tokens ``missing`` after full epochs.

    A histogram over the leading hash bits locates the bucket where the cumulative token count reaches that amount.
    Only that bucket's documents feed the next, finer histogram, until the bucket contains a single hash value.
    """
    boundaries = targets.select(
        "share", "stratum", "missing", lit(0).cast("long").alias("outer")
    )
    cumulative_window = Window.partitionBy("stratum", "outer").orderBy("bucket")
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = shiftright("draw", shift)
        histogram = (
            hashed_docs.groupBy("stratum", bucket.alias("bucket"))
            .agg(
                F.sum("tokens").alias("tokens"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn("outer", shiftright("bucket", BUCKET_BITS))
            .withColumn(
                "before", F.sum("tokens").over(cumulative_window) - col("tokens")
            )
        )
        boundaries, n_unresolved = store(
            histogram.join(
                boundaries.select("share", "stratum", "outer", "missing"),
                ["stratum", "outer"],
            )
            .withColumns(
                {"missing": col("missing") - col("before"), "outer": col("bucket")}
            )
            .filter((col("missing") >= 0) & (col("missing") < col("tokens"))),
            counting=col("lowest") < col("highest"),
        )
        if not n_unresolved:
            break
        hashed_docs = materialize(
            hashed_docs.withColumn("outer", bucket).join(
                boundaries, ["stratum", "outer"], "left_semi"
            )
        )
    include_boundary_doc = 2 * col("missing") >= col("tokens")
    return boundaries.select(
        "share",
        "stratum",
        (col("lowest") + include_boundary_doc.cast("long")).alias("threshold"),
    )
