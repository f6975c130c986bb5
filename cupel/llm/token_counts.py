"""Count tokens per document in flat token files, which have no index or header.

Each file is one array of little-endian token ids with a separator id after each document. Tasks scan byte-range
blocks for the separator, so a file of any size is processed in parallel. A prefix scan over one row per block
then finds the start offset of the document that continues into each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
)

from cupel.llm.arrays import list_array
from cupel.llm.frames import int_div, shuffle_partitions
from cupel.operators.frames import materialize

BLOCK_TOKENS = 1 << 22


def list_token_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and ``length`` of files whose names match the glob, without reading them."""
    files = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select("path", "length")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path (local, HDFS, S3 or GCS) to an Arrow filesystem and the path within it."""
    scheme, authority, file_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), file_path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + file_path


def count_tokens(
    files: DataFrame,
    separator: int,
    *,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the listed files (``path``, and ``length`` in bytes).

    Returns ``path``, ``document`` (zero-based index in the file), ``start`` (position of the first token),
    ``n_tokens`` (excluding the separator) and ``terminated``, which is false for tokens after the last separator.

    Consecutive separators produce a document with 0 tokens. A document may span any number of blocks, but not
    multiple files. Files are deduplicated by path, and those that are empty or have a null path or length are
    skipped. Trailing bytes that do not form a whole token are ignored, as are extra columns. Empty input
    returns no rows.
    """
    if (
        token_bytes not in (1, 2, 4, 8)
        or not 0 <= separator < 256**token_bytes
        or not 0 < block_tokens < 1 << 31
    ):
        raise ValueError(
            "tokens take 1, 2, 4 or 8 bytes, the separator must fit one, and blocks need a token"
        )
    scanned_blocks = materialize(
        _scan(
            _split_into_blocks(files, token_bytes, block_tokens), separator, token_bytes
        )
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_state = scanned_blocks.select(
        "path",
        "offset",
        coalesce(F.sum("separators").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("resumes_at").over(preceding_window), lit(0)).alias(
            "open_since"
        ),
    )
    index = col("index")
    start = coalesce(col("offset") + get("ends", index - 1) + 1, "open_since")
    return (
        scanned_blocks.join(prefix_state, ["path", "offset"])
        .select("*", posexplode("ends").alias("index", "end"))
        .select(
            "path",
            (col("documents_before") + index).alias("document"),
            start.alias("start"),
            (col("offset") + col("end") - start).alias("n_tokens"),
            (index < col("separators")).alias("terminated"),
        )
    )


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    total_tokens = col("total")
    offset = col("offset")
    return (
        files.groupBy("path")
        .agg(int_div(F.max("length"), token_bytes).alias("total"))
        .filter(isnotnull("path") & (total_tokens > 0))
        .withColumn(
            "offset", explode(sequence(lit(0), total_tokens - 1, lit(block_tokens)))
        )
        .select(
            "path",
            "offset",
            least(total_tokens - offset, lit(block_tokens)).alias("tokens"),
            (offset + block_tokens >= total_tokens).alias("last"),
        )
        .repartition(shuffle_partitions(files))
    )


def _scan(blocks: DataFrame, separator: int, token_bytes: int) -> DataFrame:
    """Return each block's document end positions, separator count and the file offset of the next document."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            filesystem, path = resolve_filesystem(block["path"])
            with filesystem.open_input_file(path) as file:
                data = file.read_at(
                    block["tokens"] * token_bytes, block["offset"] * token_bytes
                )
            tokens = np.frombuffer(data, f"<u{token_bytes}", block["tokens"])
            sep_positions = np.flatnonzero(tokens == separator)
            ends = (
                np.append(sep_positions, len(tokens))
                if block["last"] and tokens[-1] != separator
                else sep_positions
            )
            yield pa.record_batch(
                {
                    "path": [block["path"]],
                    "offset": [block["offset"]],
                    "ends": list_array(ends.astype(np.int32), np.array([len(ends)])),
                    "separators": [len(sep_positions)],
                    "resumes_at": [
                        (
                            block["offset"] + int(sep_positions[-1]) + 1
                            if len(sep_positions)
                            else 0
                        )
                    ],
                }
            )

    return blocks.mapInArrow(
        scan_batches,
        "path string, offset long, ends array<int>, separators long, resumes_at long",
    )
