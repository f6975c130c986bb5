"""Read a feed's landing files and add the source file's modification time and path to each row."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cupel.functions.columns import column, is_first_in_partition
from cupel.functions.times import as_utc
from cupel.operators.frames import (
    MaterializedFrame,
    local_frame,
    union_all,
    with_utc_times,
)
from cupel.sources.layouts import (
    ParsedFields,
    FeedLayout,
    parse_csv_fields,
    parse_json_fields,
)
from cupel.sources.storage import (
    STORAGE_THREADS,
    StoragePath,
    literal_pattern,
    uri_to_path,
    scanned_uri,
)

INGESTION_TS = "ingestion_ts"
SOURCE_FILE = "source_file"
# A large file may be stored as a directory of chunks with this prefix, each repeating the header.
PIECE_PREFIX = "piece-"

# The driver reads headers directly for up to this many files. Above that, the executors scan for them.
MAX_OPENED_FILES = 2_000
MAX_BROADCAST_FILES = 200_000

# Format-independent reader options that control file selection.
_FILE_OPTIONS = (
    "pathglobfilter",
    "modifiedbefore",
    "modifiedafter",
    "recursivefilelookup",
)
_TEXT_FORMATS = ("csv", "json", "xml")
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# The placeholder that Spark and Hive use for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def file_metadata_columns(zone: StoragePath) -> dict[str, Column]:
    """Return columns for the source file's modification time and path (relative to the zone if inside it)."""
    relative_path = replace(col("_metadata.file_path"), lit(f"{zone.uri.rstrip('/')}/"))
    logical_path = regexp_replace(
        relative_path, rf"/{PIECE_PREFIX}[0-9]+\.[a-z]+\z", ""
    )
    return {
        INGESTION_TS: as_utc(col("_metadata.file_modification_time")),
        SOURCE_FILE: _url_decode(logical_path),
    }


def is_metadata_column(name: str) -> bool:
    """Return whether this is a file metadata column, which overrides any source field of the same name."""
    return name.lower() in (INGESTION_TS, SOURCE_FILE)


class LandingSource:
    """A source of all files at or under a path or glob pattern, except those Spark treats as hidden.

    A relative ``path`` is resolved against the landing ``zone``. Each ``name=value`` partition directory under it
    adds a column. The ``pathGlobFilter`` option filters files by name.

    With no ``options`` beyond file selection, CSV and JSON are parsed strictly as one record per line. A CSV file's
    first line is its header, every later non-empty line is a row, and a malformed JSON line yields a row of nulls.
    With other options, or for any other format, Spark's built-in reader parses the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        zone: str | StoragePath,
        path: str,
        file_format: str,
        layout: FeedLayout,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.file_format = file_format.lower()
        self.layout = layout
        self.zone = StoragePath.of(spark, zone)
        self.path = (
            StoragePath.of(spark, path)
            if re.match(r"/|\w+:/", path)
            else self.zone / path
        )
        self.options = {name.lower(): value for name, value in (options or {}).items()}
        self.options.setdefault("recursivefilelookup", "true")
        self.file_options = {
            name: value for name, value in self.options.items() if name in _FILE_OPTIONS
        }

    def declared_schema(self) -> StructType:
        """Return the schema of the layout's declared columns plus the two file metadata columns."""
        types = {
            **self.layout.types,
            INGESTION_TS: "timestamp_ntz",
            SOURCE_FILE: "string",
        }
        return StructType(
            [
                StructField(name, DataType.fromDDL(sql_type))
                for name, sql_type in types.items()
            ]
        )

    def files(self) -> FileBatch | None:
        """Return a batch of the files currently present, or None if there are none."""
        return (
            batch
            if self.path.has_matches()
            and (batch := FileBatch(self, [str(self.path)])).uris
            else None
        )

    def read(self) -> DataFrame:
        """Read all files into a typed DataFrame."""
        return (
            batch.read()
            if (batch := self.files())
            else local_frame(self.spark, [], self.declared_schema())
        )

    def deliveries(self) -> Iterator[FileBatch]:
        """Yield one batch per modification time, oldest first. Lists the files once and opens none of them."""
        if self.path.has_matches():
            files_df = self.spark.read.load(
                str(self.path), "binaryFile", **self.file_options
            )
            batches_df = (
                files_df.groupBy("modificationTime")
                .agg(collect_list("path"))
                .orderBy("modificationTime")
            )
            for _, paths in batches_df.toLocalIterator():
                yield FileBatch(self, list(map(literal_pattern, paths)))

    def stream_files(self, files_per_batch: int) -> DataFrame:
        """Stream the paths of files as they arrive. Pass each micro-batch to ``read_files`` to load its rows."""
        # By default, Spark skips files more than a week older than the newest one the stream has seen.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        # Use a glob pattern, since a plain path fails if the directory does not exist yet.
        name = self.path.name
        pattern = (
            self.path
            if "{" in name
            else self.path.parent / ("{" + name.replace(",", r"\,") + "}")
        )
        return reader.load(
            str(pattern), "binaryFile", _LISTING_SCHEMA, **self.file_options
        ).select("path")

    def read_files(self, paths_df: DataFrame) -> DataFrame:
        """Read the files in one ``stream_files`` micro-batch into a typed DataFrame."""
        patterns = [literal_pattern(path) for (path,) in paths_df.collect()]
        return (
            FileBatch(self, patterns).read()
            if patterns
            else local_frame(self.spark, [], self.declared_schema())
        )


class FileBatch:
    """A batch of files from one feed. The file listing is held in memory, as it is for any Spark scan."""

    def __init__(self, source: LandingSource, patterns: list[str]):
        self._source = source
        self._spark = source.spark
        self._patterns = patterns
        self._text = source.spark.read.load(patterns, "text", **source.file_options)
        self.uris = self._text.inputFiles()

    def read(self) -> DataFrame:
        """Read the batch into a typed DataFrame with file metadata columns."""
        source = self._source
        if (
            source.file_format in ("csv", "json")
            and source.options == source.file_options
        ):
            fields = (
                self._csv_lines()
                if source.file_format == "csv"
                else parse_json_fields(self._lines(), source.layout)
            )
        else:
            fields = self._records()
        fields = fields.with_texts(self._folder_fields())
        data_columns = (
            value.alias(name)
            for name, value in fields.values().items()
            if not is_metadata_column(name)
        )
        return fields.rows.select(*data_columns, INGESTION_TS, SOURCE_FILE)

    def _stamped(self, df: DataFrame, *columns: Column) -> DataFrame:
        return df.select(
            *columns,
            *(
                value.alias(name)
                for name, value in file_metadata_columns(self._source.zone).items()
            ),
        )

    def _lines(self, *columns: Column) -> DataFrame:
        return self._stamped(self._text, col("value").alias("line"), *columns).filter(
            col("line") != ""
        )

    @cached_property
    def _headers(self) -> dict[str, str]:
        """The first non-empty line of each file, keyed by URI. Files without one are omitted."""
        if len(self.uris) <= MAX_OPENED_FILES:
            with ThreadPoolExecutor(STORAGE_THREADS) as pool:
                lines = pool.map(
                    lambda uri: self._source.path.at(uri_to_path(uri)).first_line(),
                    self.uris,
                )
            return {
                uri: line
                for uri, line in zip(map(scanned_uri, self.uris), lines, strict=True)
                if line
            }
        first_splits_df = self._text.filter(
            (col("_metadata.file_block_start") == 0) & (col("value") != "")
        )
        indexed_df = first_splits_df.select(
            "_metadata.file_path",
            "value",
            monotonically_increasing_id().alias("number"),
        )
        return dict(
            indexed_df.groupBy("file_path")
            .agg(min_by("value", "number"))
            .toLocalIterator()
        )

    def _csv_lines(self) -> ParsedFields:
        """Join each file's header to its lines across all splits, drop the header row and parse the rest."""
        headers = local_frame(
            self._spark, self._headers.items(), "_file string, header_line string"
        )
        headers = MaterializedFrame(
            headers.withColumn("_file", xxhash64("_file")), len(self._headers)
        )
        lines_df = self._lines(
            xxhash64("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start"),
        )
        is_header_candidate = (col("file_block_start") == 0) & (
            col("line") == col("header_line")
        )
        records_df = lines_df.join(headers.join_side(MAX_BROADCAST_FILES), "_file")
        records_df = records_df.filter(
            ~is_first_in_partition(when(is_header_candidate, col("_file")))
        )
        return parse_csv_fields(
            records_df, set(self._headers.values()), self._source.layout
        )

    def _records(self) -> ParsedFields:
        """Read with Spark's reader. It maps CSV fields by position, so each distinct header needs its own scan."""
        source = self._source
        patterns_by_header = defaultdict(list)
        if (
            source.file_format == "csv"
            and str(source.options.get("header", True)).lower() == "true"
        ):
            for uri, header in self._headers.items():
                patterns_by_header[header].append(literal_pattern(uri_to_path(uri)))
        df = union_all(
            map(
                self._scan,
                (
                    patterns_by_header.values()
                    if len(patterns_by_header) > 1
                    else [self._patterns]
                ),
            )
        )
        column_sources = source.layout.sources_by_column(
            name for name in df.columns if not is_metadata_column(name)
        )
        typed = {
            name: coalesce(*map(column, names), lit(None))
            for name, names in column_sources.items()
        }
        return ParsedFields(df, {}, source.layout, typed)

    def _scan(self, patterns: list[str]) -> DataFrame:
        source = self._source
        defaults = {
            "header": True,
            "mergeschema": True,
            "inferschema": source.layout.infer_others,
        }
        reader = self._spark.read.format(source.file_format).options(
            **defaults | source.options
        )
        df = reader.load(patterns)
        if source.file_format in _TEXT_FORMATS:
            # Read declared columns as strings, since schema inference can lose data such as a key's leading zeros.
            fields = [
                (
                    StructField(field.name, StringType())
                    if source.layout.type_of(field.name)
                    else field
                )
                for field in df.schema
            ]
            df = reader.schema(StructType(fields)).load(patterns)
        return with_utc_times(
            self._stamped(
                df,
                *(column(name) for name in df.columns if not is_metadata_column(name)),
            )
        )

    def _folder_fields(self) -> dict[str, Column]:
        """Return a string column for each partition key in the ``name=value`` directories under the feed's path."""
        base_path = re.sub(r"[^/]*[*?\[{].*", "", str(self._source.path))
        folders = {
            uri_to_path(uri).removeprefix(base_path).rpartition("/")[0]
            for uri in self.uris
        }
        names = dict.fromkeys(
            name
            for folder in sorted(folders)
            for name in re.findall(r"(?:^|/)([^/=]+)=", folder)
        )

        def extract_partition_value(name: str) -> Column:
            encoded = regexp_extract(SOURCE_FILE, rf"(?:^|/)\Q{name}\E=([^/]*)/", 1)
            return when(~encoded.isin("", _NULL_PARTITION), _url_decode(encoded))

        return {unquote(name): extract_partition_value(name) for name in names}


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
