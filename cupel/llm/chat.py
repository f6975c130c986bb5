"""Format conversations for fine-tuning, with a loss mask over the text the model is trained on.

Each turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is escaped to
prevent special-token injection: wherever ``<`` and ``|`` are separated by zero or more backslashes, one more
backslash is inserted. All other text is unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from cupel.llm.reply_trees import PATH, best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_reply_trees(
    messages: DataFrame,
    *,
    per_tree: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format one conversation per path selected by ``best_paths``, which documents how malformed trees are handled.

    Returns ``tree_id``, ``leaf_id``, ``path_score``, the ``formatted`` text and its ``loss_mask``: the ``start``
    and exclusive ``end``, in code points, of each text whose role is in ``loss_roles``. A null text or role becomes
    an empty string. Text is never truncated. Extra columns are ignored, and empty input produces no rows.
    """
    header = concat(lit(TURN_START), url_encode(coalesce("role", lit(""))), lit("\n"))
    path_window = Window.partitionBy(*PATH).orderBy("depth")
    turn_length = length("head") + length("body") + len(TURN_END)
    body_end = F.sum(turn_length).over(path_window) - len(TURN_END)
    turns_df = (
        best_paths(messages, per_tree=per_tree)
        .select(
            *PATH,
            "depth",
            "role",
            header.alias("head"),
            _escape_special_tokens(coalesce("text", lit(""))).alias("body"),
        )
        .withColumn("end", body_end)
    )
    sorted_turns = sort_array(
        collect_list(
            struct("depth", concat("head", "body", lit(TURN_END)).alias("turn"))
        )
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    return turns_df.groupBy(*PATH).agg(
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
            "loss_mask"
        ),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_and_body = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(header_and_body[0]).alias("role"),
            _unescape_special_tokens(header_and_body[1]).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_spans(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Extract the original, unescaped text of each span in the loss mask."""

    def extract_span(span: Column) -> Column:
        return _unescape_special_tokens(
            substring(
                formatted,
                (span.start + 1).cast("int"),
                (span.end - span.start).cast("int"),
            )
        )

    return transform(loss_mask, extract_span)


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")
