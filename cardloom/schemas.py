"""Declared schemas of the input tables, as Spark DDL."""

IMAGE_URIS_TYPE = "MAP<STRING, STRING>"
CARD_FACES_TYPE = f"ARRAY<STRUCT<name: STRING, image_uris: {IMAGE_URIS_TYPE}>>"

# Card record fields and their types, excluding the id.
CARD_FIELDS = {
    "name": "STRING",
    "lang": "STRING",
    "layout": "STRING",
    "set_code": "STRING",
    "collector_number": "STRING",
    "released_at": "STRING",
    "type_line": "STRING",
    "oracle_text": "STRING",
    "cmc": "DOUBLE",
    "colors": "ARRAY<STRING>",
    "color_identity": "ARRAY<STRING>",
    "rarity": "STRING",
    "image_uris": IMAGE_URIS_TYPE,
    "card_faces": CARD_FACES_TYPE,
}

# Maps each field to its key in the source JSON.
SOURCE_KEYS = {field: field for field in CARD_FIELDS} | {"set_code": "set"}

CARD_RECORDS_SCHEMA = "card_id BIGINT, " + ", ".join(
    f"{name} {dtype}" for name, dtype in CARD_FIELDS.items()
)

CARD_DUMP_SCHEMA = "card_id BIGINT, " + ", ".join(
    f"`{SOURCE_KEYS[name]}` {dtype}" for name, dtype in CARD_FIELDS.items()
)

METADATA_FIELDS = (
    "image_paths STRING, cmc DOUBLE, collector_number STRING, num_colors INT, colors STRING, "
    "year INT, num_types INT, text_length INT, color_identity STRING, rarity STRING, "
    "supertypes STRING, types STRING, subtypes STRING"
)
METADATA_COLUMNS = tuple(field.split()[0] for field in METADATA_FIELDS.split(","))

TYPE_CATALOG_SCHEMA = (
    "supertypes ARRAY<STRING>, types ARRAY<STRING>, subtypes MAP<STRING, ARRAY<STRING>>"
)

# card_features is omitted: its indicator columns depend on the data, so its schema is read from its files.
TABLE_SCHEMAS = {
    "card_records": CARD_RECORDS_SCHEMA,
    "card_feed": "feed_id BIGINT, card_id BIGINT, updated_at TIMESTAMP, payload STRING",
    "catalog_responses": "endpoint STRING, status INT, entries ARRAY<STRING>",
    "bulk_manifests": (
        "manifest_id BIGINT, fetched_at TIMESTAMP, "
        "entries ARRAY<STRUCT<type: STRING, download_uri: STRING, size: BIGINT>>"
    ),
    "image_files": "path STRING, size_bytes BIGINT, modified_at TIMESTAMP",
    "image_fetches": (
        "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, status INT, size_bytes BIGINT"
    ),
    "image_bodies": "image_id BIGINT, card_id BIGINT, size_label STRING, content BINARY",
    "image_responses": "response_id BIGINT, url STRING, status INT, content BINARY",
    "card_metadata": f"row_id BIGINT, {METADATA_FIELDS}",
    "sheet_rows": "row_id BIGINT, sheet_id BIGINT, cells ARRAY<STRING>",
    "prediction_log": (
        "prediction_id BIGINT, run_id BIGINT, card_id BIGINT, scored_at TIMESTAMP, "
        "y_true INT, y_pred INT"
    ),
    "monitor_runs": (
        "run_id BIGINT, model_name STRING, started_at TIMESTAMP, test_status STRING, "
        "test_log STRING"
    ),
}
