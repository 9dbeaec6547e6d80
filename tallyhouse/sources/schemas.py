"""Schema definitions for the source tables."""

SCHEMAS: dict[str, dict[str, str]] = {
    "players": {"id": "bigint", "race_id": "bigint", "payer": "int"},
    "race": {"race_id": "bigint", "race": "string"},
    "item_catalog": {"item_code": "bigint", "game_items": "string"},
    # `id` is the buyer's player ID. Purchases have no primary key.
    "purchases": {
        "id": "bigint",
        "item_code": "bigint",
        "amount": "decimal(18,2)",
        "date": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "flats": {
        "id": "bigint",
        "city_id": "bigint",
        "type_id": "bigint",
        "total_area": "double",
        "rooms": "int",
        "balcony": "int",
        "ceiling_height": "double",
        "floors_total": "int",
        "floor": "int",
        "is_apartment": "int",
        "open_plan": "int",
        "parks_around3000": "int",
        "ponds_around3000": "int",
    },
    # A null `days_exposition` means that the listing is still open.
    "advertisement": {
        "id": "bigint",
        "first_day_exposition": "date",
        "days_exposition": "double",
        "last_price": "decimal(18,2)",
    },
    # Each CDC record contains the full listing row. A higher `change_id` is newer.
    "advert_changes": {
        "change_id": "bigint",
        "id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "int",
        "first_day_exposition": "date",
        "days_exposition": "double",
        "last_price": "decimal(18,2)",
    },
    "city": {"city_id": "bigint", "city": "string"},
    "settlement_type": {"type_id": "bigint", "type": "string"},
}


def ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
