"""Schemas of the tables that the jobs read and write."""

PRICE_TYPE = "decimal(38,9)"

# Source columns, in the order used to compute the row hash.
RAW_COLUMNS = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "flat_model",
    "lease_commence_date",
    "remaining_lease",
    "resale_price",
)
NUMBER_TYPES = {
    "floor_area_sqm": "double",
    "lease_commence_date": "bigint",
    "resale_price": PRICE_TYPE,
}
ADDRESS_COLUMNS = ("town", "street_name", "block")

SNAPSHOT_SCHEMA = dict.fromkeys(RAW_COLUMNS, "string")
ARCHIVE_SCHEMA = {"snapshot_date": "date", **SNAPSHOT_SCHEMA}
DOWNLOADS_SCHEMA = {"file_id": "bigint", "snapshot_date": "date", "content": "string"}
TOWN_LOOKUP_SCHEMA = {
    "town_id": "bigint",
    "town": "string",
    "region": "string",
    "is_mature_estate": "boolean",
}
STOREY_LOOKUP_SCHEMA = {
    "storey_id": "bigint",
    "storey_range": "string",
    "storey_category": "string",
}
ENQUIRIES_SCHEMA = {
    "enquiry_id": "bigint",
    "asked_on": "date",
    "town": "string",
    "street_name": "string",
    "flat_type": "string",
    "floor_area_sqm": "double",
    "storey": "bigint",
    "remaining_lease_years": "bigint",
    "budget": "bigint",
}

MAIN_SCHEMA = {
    "unique_id": "string",
    "row_md5sum": "string",
    "row_counter": "bigint",
    **SNAPSHOT_SCHEMA,
    **NUMBER_TYPES,
}
FACT_SCHEMA = {
    "transaction_id": "string",
    "date": "date",
    "town_id": "bigint",
    "storey_id": "bigint",
    "block": "string",
    "street_name": "string",
    "flat_type": "string",
    "floor_area_sqm": "double",
    "flat_model": "string",
    "lease_commence_date": "bigint",
    "remaining_lease": "string",
    "lease_value_category": "string",
    "resale_price": PRICE_TYPE,
    "price_per_sqm": "double",
    "price_tier": "string",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a column-to-type mapping into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
