"""Parse raw CSV and JSON lines into typed columns, resolving fields by the names in each file."""

from __future__ import annotations

import csv
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    json_object_keys,
    lit,
    lower,
    map_filter,
    nullif,
    size,
    split,
    to_json,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from cupel.functions.parsing import infer_kind, evolve_kind, parse_as, parse_kind
from cupel.functions.records import (
    parse_csv_record,
    parse_json_values,
    single_element_or_null,
)
from cupel.operators.frames import (
    MaterializedFrame,
    local_frame,
    with_columns_evaluated_once,
)

# Maximum number of JSON keys promoted to columns, most frequent first. The remaining keys are stored in OTHER_FIELDS
# as a single JSON object.
MAX_JSON_COLUMNS = 1_000
OTHER_FIELDS = "other_fields"
MAX_BROADCAST_HEADERS = 50_000


def parse_header(header_line: str) -> list[str]:
    return next(csv.reader([header_line]), [])


@dataclass(frozen=True)
class FeedLayout:
    """Schema settings for a feed, known before its files are read.

    ``types`` declares the columns' SQL types, and ``renames`` maps source field names to column names. Undeclared
    fields are read as strings or, with ``infer_others``, as the narrowest type that fits all their values.
    Inferred columns already in ``stored`` keep their type, except that integers can widen to doubles.
    ``fill_absent`` includes declared columns even if they are missing from every file.
    """

    types: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)
    infer_others: bool = False
    fill_absent: bool = True
    stored: Mapping[str, str] = field(default_factory=dict)

    def type_of(self, field_name: str) -> str | None:
        """Return the declared type of the column that a source field maps to, or None if undeclared."""
        return _lookup_type(self.types, self.renames.get(field_name, field_name))

    def sources_by_column(self, field_names: Iterable[str]) -> dict[str, list[str]]:
        """Map each table column to its source field names, with declared columns first.

        Spark cannot store columns whose names differ only by case, so such fields map to the same column.
        """
        sources: dict[str, list[str]] = {name: [] for name in self.types}
        canonical_names = {name.lower(): name for name in self.types}
        for field_name in dict.fromkeys(field_names):
            name = self.renames.get(field_name, field_name)
            sources.setdefault(
                canonical_names.setdefault(name.lower(), name), []
            ).append(field_name)
        return {
            name: source_fields
            for name, source_fields in sources.items()
            if source_fields or self.fill_absent
        }


@dataclass(frozen=True, eq=False)
class ParsedFields:
    """Parsed fields as column expressions over ``rows``: raw strings in ``texts`` and typed values in ``typed``."""

    rows: DataFrame
    texts: Mapping[str, Column]
    layout: FeedLayout
    typed: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def of(
        cls, lines_df: DataFrame, texts: Mapping[str, Column], layout: FeedLayout
    ) -> ParsedFields:
        """Evaluate each raw field once, keeping the generated conversion code small enough for the JVM to compile."""
        raw_columns = {
            f"_text_{index}": text for index, text in enumerate(texts.values())
        }
        return cls(
            with_columns_evaluated_once(lines_df, raw_columns),
            dict(zip(texts, map(col, raw_columns), strict=True)),
            layout,
        )

    def with_texts(self, extra_fields: Mapping[str, Column]) -> ParsedFields:
        """Add raw string fields. For an existing column, they act as fallbacks where its value is null."""
        texts = dict(self.texts)
        for name, source_fields in self.layout.sources_by_column(
            [*self.typed, *self.texts, *extra_fields]
        ).items():
            if fallbacks := [
                extra_fields[field_name]
                for field_name in source_fields
                if field_name in extra_fields
            ]:
                texts[name] = coalesce(texts.get(name, lit(None)), *fallbacks)
        return replace(self, texts=texts)

    def values(self) -> dict[str, Column]:
        """Return a typed expression for each column. Empty, missing and unparseable values become null."""
        declared, values = self.layout.types, {}
        kinds = dict.fromkeys(
            (name for name in self.texts if name not in declared), "string"
        )
        if kinds and self.layout.infer_others:
            kinds = dict(
                zip(
                    kinds,
                    self.rows.agg(*map(self._kind_of, kinds)).first(),
                    strict=True,
                )
            )
        for name, value in self.typed.items():
            values[name] = value.try_cast(declared[name]) if name in declared else value
        for name, text in self.texts.items():
            parsed = (
                parse_as(text, declared[name])
                if name in declared
                else parse_kind(text, kinds[name])
            )
            values[name] = coalesce(values[name], parsed) if name in values else parsed
        return values

    def _kind_of(self, name: str) -> Column:
        stored_type = _lookup_type(self.layout.stored, name)
        return (
            evolve_kind(self.texts[name], stored_type)
            if stored_type
            else infer_kind(self.texts[name])
        )


def _lookup_type(types: Mapping[str, str], name: str) -> str | None:
    return next(
        (
            sql_type
            for column_name, sql_type in types.items()
            if column_name.lower() == name.lower()
        ),
        None,
    )


def with_field_list(lines_df: DataFrame, width: int) -> DataFrame:
    """Add ``_fields``, an array that starts with the first ``width`` fields of the CSV ``line``.

    An empty field may be an empty string or null. Most lines have no quotes, and splitting them on commas
    is three times as fast as the CSV parser.
    """
    line = col("line")
    parsed_df = with_columns_evaluated_once(
        lines_df, {"_record": when(line.contains('"'), parse_csv_record(line, width))}
    )
    return parsed_df.withColumn(
        "_fields",
        when(isnull("_record"), split(line, ",")).otherwise(array("_record.*")),
    )


def parse_csv_fields(
    lines_df: DataFrame, headers: Collection[str], layout: FeedLayout
) -> ParsedFields:
    """Parse each row's CSV ``line`` using its ``header_line``; ``headers`` lists the distinct header lines.

    Each line is split once, and its header gives the position of each column, so files with different
    layouts can be read in a single scan. Extra fields are ignored. Also adds ``_width``, the number of
    fields in the row's header.
    """
    # Name unnamed fields by position, as pandas does.
    names_by_header = {
        header: [
            name or f"Unnamed: {position}"
            for position, name in enumerate(parse_header(header))
        ]
        for header in sorted(headers) or [""]
    }
    sources = layout.sources_by_column(
        name for names in names_by_header.values() for name in names
    )

    def get_column_positions(names: list[str]) -> list[int]:
        positions = {
            name: position for position, name in reversed(list(enumerate(names)))
        }
        return [
            next((positions[name] for name in aliases if name in positions), -1)
            for aliases in sources.values()
        ]

    header_lookup = [
        (header, len(names), get_column_positions(names))
        for header, names in names_by_header.items()
    ]
    header_lookup = local_frame(
        lines_df.sparkSession,
        header_lookup,
        "header_line string, _width int, _positions array<int>",
    )
    joined_df = lines_df.join(
        MaterializedFrame(header_lookup, len(names_by_header)).join_side(
            MAX_BROADCAST_HEADERS
        ),
        "header_line",
    )
    fields_df = with_field_list(joined_df, max(map(len, names_by_header.values())))
    texts = {
        name: expr(f"get(_fields, _positions[{index}])")
        for index, name in enumerate(sources)
    }
    return ParsedFields.of(fields_df, texts, layout)


def parse_json_fields(lines_df: DataFrame, layout: FeedLayout) -> ParsedFields:
    """Parse each row's JSON ``line``. ``_record`` is null unless the line is exactly one complete JSON object."""
    column_keys, has_other_keys = _discover_json_keys(lines_df, layout)
    schema = StructType(
        [StructField(key, StringType()) for key in column_keys or ["none"]]
    )
    # Rename fields by position, since keys that differ only by case would be ambiguous.
    positional_schema = StructType(
        [StructField(f"field_{n}", StringType()) for n in range(len(schema))]
    )
    parsed_df = with_columns_evaluated_once(
        lines_df, {"_records": parse_json_values(col("line"), schema)}
    )
    fields_df = with_columns_evaluated_once(
        parsed_df,
        {"_record": single_element_or_null(col("_records")).cast(positional_schema)},
    )

    def coalesce_fields(keys: Sequence[str]) -> Column:
        fields = [f"_record.field_{column_keys.index(key)}" for key in keys]
        return expr(f"coalesce({', '.join(fields or ['string(NULL)'])})")

    texts = {
        name: coalesce_fields(keys)
        for name, keys in layout.sources_by_column(column_keys).items()
    }
    if has_other_keys:
        all_fields = single_element_or_null(
            parse_json_values(col("line"), MapType(StringType(), VariantType()))
        )
        other_fields = map_filter(all_fields, lambda key, _: ~key.isin(column_keys))
        texts[OTHER_FIELDS] = nullif(to_json(other_fields), lit("{}"))
    return ParsedFields.of(fields_df, texts, layout)


def _discover_json_keys(
    lines_df: DataFrame, layout: FeedLayout
) -> tuple[list[str], bool]:
    """Return the JSON keys to promote to columns, and whether any other keys exist.

    A line with more than ``MAX_JSON_COLUMNS`` keys contributes only its declared keys.
    """
    key, keys = col("key"), col("keys")
    is_declared = lower(key).isin(
        [name.lower() for name in (*layout.types, *layout.renames)]
    )
    candidate_key = when(
        is_declared | ((size(keys) <= MAX_JSON_COLUMNS) & (key != OTHER_FIELDS)), key
    )
    key_counts_df = (
        with_columns_evaluated_once(
            lines_df.select("line"), {"keys": json_object_keys("line")}
        )
        .select(keys, explode(keys).alias("key"))
        .groupBy(candidate_key.alias("key"))
        .count()
    )
    top_rows = (
        key_counts_df.orderBy(key.isNotNull(), ~is_declared, desc("count"), key)
        .limit(MAX_JSON_COLUMNS + 1)
        .collect()
    )
    column_keys = [row.key for row in top_rows if row.key is not None][
        :MAX_JSON_COLUMNS
    ]
    return sorted(column_keys), len(top_rows) > len(column_keys)
