"""Declared schemas of the carrier's tables, as DDL."""

SHIPMENT_COLUMNS = (
    "package_id",
    "origin_city",
    "destination_city",
    "region",
    "status",
    "weight_kg",
    "shipping_cost",
)
HISTORY_COLUMNS = (*SHIPMENT_COLUMNS, "shipped_at", "account_id")

# Shipment schema for file exchange. `region` is the destination region.
SHIPMENT = (
    "package_id string, origin_city string, destination_city string, region string, "
    "status string, weight_kg double, shipping_cost double"
)

# Stored shipments add the handover time and the billing account (null for walk-in customers).
HISTORY = f"{SHIPMENT}, shipped_at timestamp_ntz, account_id bigint"

CORRECTION = (
    f"correction_id bigint, change_type string, changed_at timestamp_ntz, {HISTORY}"
)

# `scanned_at` is event time (device clock); `received_at` is ingestion time (carrier clock).
SCAN = (
    "scan_id bigint, package_id string, city string, status string, "
    "scanned_at timestamp_ntz, received_at timestamp_ntz, note string"
)

CSV_LINE = "file_name string, line_no bigint, line_text string"

INTAKE = (
    "parcel_no bigint, origin_city string, destination_city string, status string, "
    "weight_g int, extra_cents int"
)

LEGACY_SHIPMENT = "package_id string, region string, shipping_cost bigint"

CITY = "city string"

REGION_MEMBER = "city string, region string"

FUEL_INDEX = "region string, fuel_surcharge double"

# Bitemporal: a surcharge is valid from `effective_at` and known from `recorded_at`.
SURCHARGE_CHANGE = (
    "change_id bigint, region string, fuel_surcharge double, "
    "effective_at timestamp_ntz, recorded_at timestamp_ntz"
)

TABLES = {
    "shipping_history": HISTORY,
    "parcel_scans": SCAN,
    "shipping_corrections": CORRECTION,
    "shipping_csv": CSV_LINE,
    "parcel_intake": INTAKE,
    "legacy_shipments": LEGACY_SHIPMENT,
    "city_list": CITY,
    "region_members": REGION_MEMBER,
    "fuel_index": FUEL_INDEX,
    "surcharge_changes": SURCHARGE_CHANGE,
}
