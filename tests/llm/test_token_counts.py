"""Tests for finding document boundaries in flat token files, regardless of block size."""

import random

import numpy as np
import pytest

from cupel.llm.token_counts import count_tokens, list_token_files
from cupel.operators.frames import local_frame
from tests.compare import assert_same_rows

SEPARATOR = 0x0102


def write(path, lengths, *, tail=0, dtype="<u2", stray=b""):
    """Write documents of the given lengths to a token file and return the expected rows.

    The filler token decodes as a separator if a read is misaligned by one byte.
    """
    tokens, rows = [], []
    for doc_index, length in enumerate([*lengths, tail] if tail else lengths):
        terminated = doc_index < len(lengths)
        rows.append((path.name, doc_index, len(tokens), length, terminated))
        tokens += [0x0201] * length + [SEPARATOR] * terminated
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(np.array(tokens, dtype).tobytes() + stray)
    return rows


def collect_token_counts(files_df, **options):
    return [
        (row.path.rpartition("/")[2], *row[1:])
        for row in count_tokens(files_df, SEPARATOR, **options).collect()
    ]


@pytest.mark.parametrize("block_tokens", [1, 7, 64, 100_000])
def test_counts_tokens_across_block_boundaries(spark, tmp_path, block_tokens):
    lengths = random.Random(0).choices([0, 0, 1, 6, 7, 63, 200], k=40)
    expected = [
        *write(tmp_path / "a 100% é+.bin", lengths),
        *write(tmp_path / "deeper" / "cut off.bin", [3, 0], tail=150, stray=b"\x02"),
        *write(tmp_path / "no separator.bin", [], tail=14),
        *write(tmp_path / "only separators.bin", [0, 0, 0]),
        *write(tmp_path / "empty.bin", []),
    ]
    (tmp_path / "notes.txt").write_text("no tokens")
    assert_same_rows(
        collect_token_counts(
            list_token_files(spark, str(tmp_path), "*.bin"), block_tokens=block_tokens
        ),
        expected,
    )


def test_four_byte_tokens_and_very_long_document(spark, tmp_path):
    expected = write(tmp_path / "wide.bin", [1_000_000, 2], dtype="<u4")
    assert_same_rows(
        collect_token_counts(
            list_token_files(spark, str(tmp_path)), token_bytes=4, block_tokens=90_000
        ),
        expected,
    )


def test_edge_case_file_listings(spark, tmp_path):
    expected = write(tmp_path / "a.bin", [2, 1])
    path = str(tmp_path / "a.bin")
    rows = [
        (path, 10, -1, -1),
        (path, 10, -2, -2),
        (None, 10, 0, 0),
        (f"{path}.absent", None, 0, 0),
    ]
    schema = "path string, length long, offset long, total long"
    assert_same_rows(collect_token_counts(local_frame(spark, rows, schema)), expected)
    assert collect_token_counts(local_frame(spark, [], schema)) == []


def test_rejects_separator_exceeding_token_width(spark, tmp_path):
    with pytest.raises(ValueError, match="separator must fit"):
        count_tokens(list_token_files(spark, str(tmp_path)), 70_000)
