"""Schema, validation and deduplication rules for card transactions."""

from __future__ import annotations

from cupel.operators.dedupe import CleaningRules, Precedence
from cupel.sources.landing import INGESTION_TS
from cupel.sources.layouts import FeedLayout

# Schema of the issuer's export, in source column order.
EXPORT_TYPES = {
    "id": "bigint",
    "trans_date_trans_time": "string",
    "card_id": "bigint",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "home_area": "string",
    "lat": "double",
    "long": "double",
    "city_pop": "bigint",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "int",
    "memo": "string",
}

# Landing files add the version's event timestamp and store the row number under the default index column name.
LAYOUT = FeedLayout(
    types={**EXPORT_TYPES, "event_ts": "timestamp_ntz"}, renames={"Unnamed: 0": "id"}
)
# For exports with other columns: no schema is declared, and all column types are inferred from the data.
INFERRED_LAYOUT = FeedLayout(renames=LAYOUT.renames, infer_others=True)

# Rows missing any of these values are excluded from silver.
REQUIRED_COLUMNS = ("merchant", "category", "id")

# Break ties between equally recent duplicates by smallest amount, since conflicting duplicates are inflated.
TIE_BREAKERS = ("amt", "id", "merchant", "category", "is_fraud")

CLEANING = CleaningRules(
    keys=("trans_num",),
    precedence=Precedence(latest=("event_ts", INGESTION_TS), smallest=TIE_BREAKERS),
    required=REQUIRED_COLUMNS,
)

# Columns that identify a transaction version, regardless of its ingestion batch.
VERSION_COLUMNS = (
    "trans_num",
    "id",
    "merchant",
    "category",
    "amt",
    "is_fraud",
    "event_ts",
)
CORE_COLUMNS = (*VERSION_COLUMNS, INGESTION_TS)
