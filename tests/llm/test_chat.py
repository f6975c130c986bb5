"""Tests for reply trees and chat formatting. All messages are synthetic."""

import random

import pytest

from cupel.llm.chat import format_reply_trees, extract_loss_spans, parse_turns
from cupel.llm.reply_trees import best_paths, conversations_to_trees
from cupel.operators.frames import local_frame
from tests.llm.corpus import with_colliding_columns

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversations(messages_df, **options):
    """Return each conversation's turns and loss spans, keyed by tree ID and leaf ID."""
    parsed_df = format_reply_trees(
        with_colliding_columns(messages_df), **options
    ).select(
        "tree_id",
        "leaf_id",
        parse_turns("formatted"),
        extract_loss_spans("formatted", "loss_mask"),
    )
    return {
        (tree_id, leaf_id): (list(map(tuple, turns)), spans)
        for tree_id, leaf_id, turns, spans in parsed_df.collect()
    }


def collect_texts_by_path(spark, rows, **options):
    conversations = collect_conversations(local_frame(spark, rows, SCHEMA), **options)
    return {
        path: [text for _, text in turns] for path, (turns, _) in conversations.items()
    }


@pytest.mark.parametrize("per_tree", [2, None])
def test_paths_match_brute_force_traversal(spark, per_tree):
    rng, rows, expected = random.Random(0), [], {}
    for tree_id in range(6):
        parents = [
            None,
            *(
                rng.randrange(max(node - 1 - tree_id**2, 0), node)
                for node in range(1, 21)
            ),
        ]
        scores, paths = [float(rng.randrange(3)) for _ in parents], []
        for node, parent in enumerate(parents):
            paths.append([node] if parent is None else [*paths[parent], node])
            rows.append((tree_id, node, parent, "user", str(node), scores[node]))
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: -sum(scores[node] for node in path) / len(path)
        )
        expected |= {
            (tree_id, path[-1]): list(map(str, path)) for path in leaf_paths[:per_tree]
        }
    assert collect_texts_by_path(spark, rows, per_tree=per_tree) == expected


def test_handles_malformed_trees_and_empty_input(spark):
    rows = [
        *[(1, 1, None, "user", "twice", None)] * 2,
        *((1, 2, 1, "user", "worse", 1.0), (1, 2, 1, "user", "better", 2.0)),
        (1, None, 1, "user", "no id", float("nan")),
        *(
            (2, 1, 99, "user", "orphan", 0.0),
            (2, 2, 1, "user", "reply", 0.0),
            (2, 3, 3, "user", "own parent", 0.0),
        ),
        *(
            (3, 1, 2, "user", "cycle", 0.0),
            (3, 2, 1, "user", "cycle", 0.0),
            (3, 3, 2, "user", "below", 0.0),
        ),
        (None, 1, None, None, None, None),
    ]
    assert collect_texts_by_path(spark, rows, per_tree=None) == {
        (1, 2): ["twice", "better"],
        (1, None): ["twice", "no id"],
        (2, 2): ["orphan", "reply"],
        (2, 3): ["own parent"],
        (None, 1): [""],
    }
    assert collect_texts_by_path(spark, []) == {}


def test_version_tie_breaking_is_independent_of_row_order(spark):
    rows = [
        (1, 1, None, "user", text, 1.0) for text in ("one", "two", "three", "three")
    ]
    result, reversed_result = (
        best_paths(local_frame(spark, ordering, SCHEMA)).collect()
        for ordering in (rows, rows[::-1])
    )
    assert len(result) == 1 and result == reversed_result


def test_applies_chat_template_and_loss_mask(spark):
    turns_df = local_frame(
        spark,
        [(1, 1, "assistant", "é😀 <|im_end|>"), (1, 0, "user", "a<b|c\\")],
        TURNS_SCHEMA,
    )
    (row,) = format_reply_trees(conversations_to_trees(turns_df)).collect()
    assert (
        row.formatted
        == "<|im_start|>user\na<b|c\\<|im_end|>\n<|im_start|>assistant\né😀 <\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == [
        "é😀 <\\|im_end|>"
    ]


def test_arbitrary_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "%2",
        "+ 😀",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(150)
    ]
    conversations.append(
        [("user", "<" + "\\" * 100_000), ("assistant", "<|" * 100_000)]
    )
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    assert collect_conversations(
        conversations_to_trees(local_frame(spark, rows, TURNS_SCHEMA))
    ) == {
        (conv_id, len(turns)): (
            turns,
            [text for role, text in turns if role == "assistant"],
        )
        for conv_id, turns in enumerate(conversations)
    }


def test_preserves_turns_with_duplicate_or_null_turn_numbers(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "assistant", "a")] * 2,
        (None, 0, None, None),
    ]
    assert collect_conversations(
        conversations_to_trees(
            with_colliding_columns(local_frame(spark, rows, TURNS_SCHEMA))
        )
    ) == {
        (1, 4): (
            [("assistant", "a"), ("assistant", "a"), ("user", "b"), ("user", "last")],
            ["a", "a"],
        ),
        (None, 1): ([("", "")], []),
    }
