"""Shared DuckDB SQL fragments used to build the reference queries defined alongside the jobs."""

INITIAL_WATERMARK = "TIMESTAMP '1900-01-01'"
IS_COMPLETE = "merchant IS NOT NULL AND category IS NOT NULL AND id IS NOT NULL"
CORE = "trans_num, id, merchant, category, amt, is_fraud, event_ts, ingestion_ts"
# DuckDB sorts nulls last in both directions.
DEDUP_ORDER = "event_ts DESC, ingestion_ts DESC, amt, id, merchant, category, is_fraud"


def watermark_for(job_id: str) -> str:
    return f"""(SELECT coalesce(max(last_ingestion_ts), {INITIAL_WATERMARK})
                FROM watermark_table AS marks WHERE marks.pipeline_id = {job_id})"""


WATERMARK = watermark_for("'1'")
PENDING_ROWS = f"(SELECT * FROM bronze_txns WHERE ingestion_ts > {WATERMARK})"
NEW_WATERMARK = f"(SELECT coalesce(max(ingestion_ts), {WATERMARK}) FROM {PENDING_ROWS} WHERE {IS_COMPLETE})"


def cleaned(
    source: str, key: str = "trans_num", order: str = DEDUP_ORDER, also: str = "true"
) -> str:
    return f"""(SELECT * FROM {source} WHERE {IS_COMPLETE} AND {also}
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"""


def merged(batch: str) -> str:
    """Build a subquery for silver_txns after upserting the batch, with batch rows flagged as ``loaded``."""
    return f"""(SELECT *, true AS loaded FROM {batch}
                UNION ALL BY NAME
                SELECT *, false AS loaded FROM silver_txns ANTI JOIN {batch} AS batch USING (trans_num))"""


def fraud_metrics(source: str) -> str:
    return f"""
        SELECT merchant, category, count(*) AS total_txn_count, sum(is_fraud)::BIGINT AS fraud_txn_count,
               sum(amt) AS total_amount, sum(if(is_fraud = 1, amt, 0)) AS fraud_amount
        FROM {source} GROUP BY merchant, category"""


DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({text}, '-?[0-9]+'), TRY_CAST({text} AS {sql_type}), NULL)"


def double(text: str) -> str:
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{DECIMAL_PATTERN}') AND isfinite({value}), {value}, NULL)"


def timestamp(text: str, pattern: str = f"{_DATE} {_TIME}") -> str:
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    return f"if({is_valid}, TRY_CAST({text} AS TIMESTAMP), NULL)"


def parse_lenient_timestamp(text: str) -> str:
    return timestamp(f"trim({text}, ' ')", f"{_DATE}([ T]{_TIME})?")


def csv_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))"""


# CTEs: ``split`` holds each landed line with its file metadata, and ``cells`` holds its non-empty values.
LANDED_CELLS = f"""
    marked AS (
        SELECT *, CASE WHEN file_format = 'json' AND json_valid(line) THEN json_type(line) = 'OBJECT'
                       ELSE false END AS is_object
        FROM landing_lines JOIN landing_files USING (file_id)),
    split AS (
        SELECT *,
               CASE WHEN file_format = 'csv' THEN {csv_fields("header_line")}
                    WHEN is_object THEN json_keys(line) END AS names,
               CASE WHEN file_format = 'csv' THEN {csv_fields("line")}
                    WHEN is_object THEN json_extract_string(line, '$.*') END AS texts
        FROM marked),
    cells AS (
        SELECT line_id, file_id, position, if(name = 'Unnamed: 0', 'id', name) AS name, text
        FROM (SELECT line_id, file_id, unnest(names) AS name, unnest(texts) AS text,
                     generate_subscripts(names, 1) AS position FROM split)
        WHERE name IS NOT NULL AND text <> '')"""

HEADER_NAMES = f"""(
    SELECT *, unnest({csv_fields("header_line")}) AS name,
           generate_subscripts({csv_fields("header_line")}, 1) AS position
    FROM landing_files WHERE file_format = 'csv')"""

CELL_MATCHES_TYPE = f"""CASE
    WHEN name IN ('id', 'card_id', 'city_pop', 'unix_time') THEN {parse_integer("text")} IS NOT NULL
    WHEN name = 'is_fraud' THEN {parse_integer("text", "INTEGER")} IS NOT NULL
    WHEN name IN ('amt', 'lat', 'long', 'merch_lat', 'merch_long') THEN {double("text")} IS NOT NULL
    WHEN name = 'event_ts' THEN {timestamp("text")} IS NOT NULL
    ELSE true END"""


def _cell(name: str) -> str:
    return f"any_value(text) FILTER (name = '{name}')"


# Adds two CTEs: ``landed`` has one typed row per non-empty line, and ``card_feed`` filters it to the card feed.
LANDED_ROWS = f"""{LANDED_CELLS},
    landed AS (
        SELECT folder, file_format, source_file, modified_ts AS ingestion_ts, {parse_integer(_cell("id"))} AS id,
               {_cell("trans_num")} AS trans_num, {_cell("merchant")} AS merchant,
               {_cell("category")} AS category, {double(_cell("amt"))} AS amt,
               {parse_integer(_cell("city_pop"))} AS city_pop, {parse_integer(_cell("is_fraud"), "INTEGER")} AS is_fraud,
               {timestamp(_cell("event_ts"))} AS event_ts, {_cell("memo")} AS memo,
               {_cell("channel")} AS channel
        FROM split LEFT JOIN cells USING (line_id) WHERE line <> ''
        GROUP BY line_id, folder, file_format, source_file, modified_ts),
    card_feed AS (SELECT * FROM landed WHERE folder = 'landing/cards')"""

# Filter NaN explicitly: DuckDB skips a range check when file statistics satisfy it, and those statistics omit NaN.
IS_SCORABLE = """amt > 0 AND unix_time > 0 AND city_pop >= 0 AND NOT isnan(amt + lat + "long" + merch_lat + merch_long)
    AND lat BETWEEN -90 AND 90 AND merch_lat BETWEEN -90 AND 90
    AND "long" BETWEEN -180 AND 180 AND merch_long BETWEEN -180 AND 180"""

FEATURE_LIST = """[ln(1 + amt), lat, "long", ln(1 + city_pop::DOUBLE), unix_time, merch_lat, merch_long]"""

# Train/test split: scorable, labeled silver rows with their feature vector ``x`` and training-set flag ``trains``.
SPLIT = f"""(
    SELECT *, {FEATURE_LIST} AS x,
           row_number() OVER (ORDER BY event_ts, trans_num) <= count(*) OVER () * 4 // 5 AS trains
    FROM silver_txns WHERE {IS_SCORABLE} AND is_fraud IN (0, 1))"""

POS_WEIGHT = f"(SELECT count_if(is_fraud = 0) / nullif(count_if(is_fraud = 1), 0) FROM {SPLIT} WHERE trains)"

LATEST_MODEL = "(SELECT * FROM saved_models ORDER BY model_version DESC LIMIT 1)"


def scored(source: str, models: str) -> str:
    """Build a subquery that returns the scorable rows with each model's version, logit and score."""
    return f"""(
        SELECT * EXCLUDE (z, h1, h2), list_dot_product(w3, h2) + b3 AS logit, 1 / (1 + exp(-logit)) AS score
        FROM (SELECT *, list_transform(w2, lambda w, i: greatest(list_dot_product(w, h1) + b2[i], 0)) AS h2
        FROM (SELECT *, list_transform(w1, lambda w, i: greatest(list_dot_product(w, z) + b1[i], 0)) AS h1
        FROM (SELECT *, list_transform(inputs, lambda v, i: (v - scaler_mean[i]) / scaler_scale[i]) AS z
        FROM (SELECT *, {FEATURE_LIST} AS inputs FROM {source} WHERE {IS_SCORABLE}), {models}))))"""
