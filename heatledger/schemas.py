"""Column names and schemas shared across the library."""

READING_KEY = ("device_id", "noted_date")
READING_COLUMNS = ("device_id", "noted_date", "temp", "location")

# Maximum device name length in the readings table, in code points.
MAX_NAME_LENGTH = 50

# Accepted CSV header names for each reading column, in order of preference.
HEADER_NAMES = {
    "device_id": ("room_id/id", "device_id"),
    "noted_date": ("noted_date",),
    "temp": ("temp",),
    "location": ("out/in", "location"),
}

# Dashboard view names: per device, per hour of day and per day.
DEVICE_VIEW = "avg_temp_por_dispositivo"
HOURLY_VIEW = "leituras_por_hora"
DAILY_VIEW = "temp_max_min_por_dia"

VIEW_SCHEMAS = {
    DEVICE_VIEW: "device_id string, avg_temp double, total_leituras bigint",
    HOURLY_VIEW: "hora int, contagem bigint, temp_media double",
    DAILY_VIEW: "data date, temp_max double, temp_min double, temp_media double",
}

RAW_READINGS = (
    "seq_no bigint, id string, room_id string, noted_date string, temp string, out_in string, "
    "received_at timestamp_ntz"
)
TEMPERATURE_READINGS = "id bigint, device_id string, noted_date timestamp_ntz, temp double, location string"
EXPORT_FILES = (
    "file_id bigint, file_name string, received_at timestamp_ntz, content string"
)
DEVICES = "device_id string, site_id bigint, model string, interval_minutes int, installed_on date"
INSPECTIONS = "inspection_id bigint, device_id string, inspected_at timestamp_ntz, fault_found boolean"
DASHBOARD_FILTERS = "filter_id bigint, view_name string, device_ids array<string>, period_dates array<date>"


def validate_view_name(name: str) -> None:
    """Raise ValueError unless ``name`` exactly matches one of the three view names."""
    if name not in VIEW_SCHEMAS:
        raise ValueError(
            f"Unknown view {name!r}; choose from {', '.join(VIEW_SCHEMAS)}"
        )
