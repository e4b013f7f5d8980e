"""Small tables of edge-case rows. All names, readings and corrupted fields are synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatledger import schemas
from heatledger.scale.skew import GROUP_ROWS_SETTING

SCHEMAS = {
    "raw_readings": schemas.RAW_READINGS,
    "temperature_readings": schemas.TEMPERATURE_READINGS,
    "export_files": schemas.EXPORT_FILES,
    "devices": schemas.DEVICES,
    "inspections": schemas.INSPECTIONS,
    "dashboard_filters": schemas.DASHBOARD_FILTERS,
}

# Force small tables through the large-scale code paths: groups count as skewed and auto-broadcast joins are disabled.
LARGE_SCALE_CONF = {
    GROUP_ROWS_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# The period spans a leap day and the 10 March DST gap in New York, the test session's time zone.
START = datetime(2024, 2, 20)
DAYS = 22

NAMES = [
    "Lab 1",
    "lab 1",
    "Lab 1 ",
    " ",
    'Hall, "North"',
    "Küche",
    "Ku\u0308che",
    "\uffee",
    "🌡" * 50,
    "007",
    "#\\",
]
BAD_NAMES = [
    None,
    "",
    "NA",
    "#N/A N/A",
    "null",
    "x" * 51,
    "Na",
    "two\nlines",
    "two\rlines",
    "two\r\nlines",
    '"',
    '""',
    "\0",
]
BAD_DATES = [
    None,
    "",
    "N/A",
    "30-02-2024 10:00",
    "01-03-2024 24:00",
    "01-03-2024 10:60",
    "1-3-2024 10:00",
    "01-13-2024 10:00",
    " 01-03-2024 10:00",
    "01-03-2024 10:00\n",
    "01-03-2024 10:00:30",
    "01/03/2024 10:00",
    "2024-03-01 10:00:59",
    "2024-03-10T02:30:00",
    "2024-03-01 10:00:60",
    "01-01-0000 00:00",
    "01-01-2000 00:00",
    "07-02-2036 06:28",
    "10-03-2024 02:30",
    "31-12-1969 23:59",
    "０１-03-2024 10:00",
]
BAD_TEMPS = [
    None,
    "",
    "NaN",
    "inf",
    "-Infinity",
    "+INF",
    "1e400",
    "80.01",
    "-0.01",
    "-0",
    "80",
    "8e1",
    ".5",
    "79.",
    "+21.5",
    " 21.5\t",
    "\v7\f",
    "21,5",
    "75.4F",
    "1d",
    "0x10",
    "2 3",
    "２４",
    ".",
    "1e",
    "-127",
    "85",
    "-15",
    "5",
    "60",
    "\xa05",
]


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_data_folder(folder: Path, **rows: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows.get(name, []), schema),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    readings = _make_readings(rng)
    feed = _make_feed(rng, readings)
    return {
        "temperature_readings": readings,
        "raw_readings": feed,
        "export_files": _make_exports(rng, feed),
        "devices": _make_devices(),
        "inspections": _make_inspections(rng),
        "dashboard_filters": _make_filters(),
    }


def _make_readings(rng: random.Random) -> list[tuple]:
    rows = []
    six_hours = timedelta(hours=6)
    one_microsecond = timedelta(microseconds=1)
    intervals = [
        timedelta(minutes=minutes) for minutes in (54, 60, 60, 66, 180, 180, 181)
    ] + [six_hours, six_hours + one_microsecond]
    for index, name in enumerate(NAMES):
        time = START + timedelta(days=index % 3)
        temp = 30.0
        while time < START + timedelta(days=DAYS):
            daily_offset = 4 * math.sin(time.day * (1 + index % 2))
            if rng.random() > (0.9 if index == 0 else 0.3):
                noise = rng.choice([0.1, 0.1, 0.6, -0.4, 5.1, 0.005, 1.115])
                temp = round(30 + daily_offset + noise, 3 if index % 2 else 1)
            if rng.random() < 0.03:
                temp = rng.choice([0.0, 80.0, 35.0, 15.1, 20.1])
            rows.append((name, time, temp, rng.choice(["In", "In", "In", "Out", None])))
            if rng.random() < 0.05:
                rows.append((name, time, 21.5, rng.choice(["In", "Out", None])))
            time = (
                (time + rng.choice(intervals)).replace(microsecond=0)
                if index % 4
                else time + rng.choice(intervals)
            )
    rows += [
        ("steady", START + timedelta(hours=3 * step), 24.15, "In")
        for step in range(8 * DAYS)
    ]
    rows += [
        ("once", datetime(2024, 3, 10, 2, 30), 36.0, "Out"),
        ("old clock", datetime(1969, 12, 31, 22, 30), 20.0, "In"),
        ("old clock", datetime(1970, 1, 1, 1, 15), 40.0, "In"),
    ]

    # A logger with a burst of readings, including hundreds of rows with the same timestamp.
    burst_start = datetime(2024, 2, 29, 23, 58)
    normal_interval = timedelta(minutes=97)
    burst_interval = timedelta(seconds=0.5)
    rows += [
        ("logger", START + step * normal_interval, rng.choice([34.0, 35.5, 36.0]), "In")
        for step in range(300)
    ]
    rows += [
        (
            "logger",
            burst_start + step * burst_interval,
            rng.choice([29.0, 35.0, 35.0]),
            "Out",
        )
        for step in range(500)
    ]
    rows += [
        ("logger", burst_start, rng.choice([20.0, 50.0]), rng.choice(["In", "Out"]))
        for _ in range(400)
    ]
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-500, 90_000), len(rows)), rows)
    ]


def _make_feed(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    delays = [0, 5, 5.5, 40, 3600, 3601, -3600, -3601, 86400, 86401, 400_000]
    rows = []
    for _, name, time, temp, location in rng.sample(
        [row for row in readings if row[2] >= START], 1500
    ):
        time = time.replace(second=0, microsecond=0) + timedelta(
            minutes=rng.choice([0, 0, 1])
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            fields = [name, f"{time:%d-%m-%Y %H:%M}", str(temp), location]
            for index, bad_values in enumerate(
                [BAD_NAMES, BAD_DATES, BAD_TEMPS, ["in", "In ", "", "Out", "In", "NA"]]
            ):
                if rng.random() < 0.1:
                    fields[index] = rng.choice(bad_values)
            received_at = time + timedelta(seconds=rng.choice(delays))
            rows.append((rng.choice([None, "", "m1", "m2"]), *fields, received_at))
    # The IDs are too large to be represented exactly as doubles, and are not in arrival order.
    return [
        (2**62 + offset, *row)
        for offset, row in zip(rng.sample(range(10**7), len(rows)), rows)
    ]


def _make_exports(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    headers = [
        ["id", "room_id/id", "noted_date", "temp", "out/in"],
        ["temp", "noted_date", "device_id", "location"],
        [
            "device_id",
            "room_id/id",
            "noted_date",
            "temp",
            "temp",
            "location",
            "out/in",
            "",
        ],
        ["room_id/id", "noted_date", "temp"],
        ["room_id/id", "noted_date", "Temp", "remark", " out/in"],
    ]

    def format_csv_field(text: str) -> str:
        skip_quoting = rng.random() < 0.8 and not set(text) & set(',"\r\n')
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    def format_csv_row(fields: list[str | None]) -> str:
        return ",".join(format_csv_field(field or "") for field in fields)

    contents = [None, "", "\ufeff", "\n\r\n", "temp\n", 'temp\n""\n \n,\n']
    for _ in range(30):
        header, newline = rng.choice(headers), rng.choice(["\n", "\r\n"])
        lines = [format_csv_row(header)]
        for _, _, name, time, temp, location, _ in rng.sample(feed[:400], 25):
            values_by_column = {
                "room_id/id": name,
                "device_id": name,
                "noted_date": time,
                "temp": temp,
                "out/in": location,
            }
            fields = [
                values_by_column.pop(column, rng.choice(["In", 'a "b",\r\n\nc', ""]))
                for column in header
            ]
            lines.append(
                format_csv_row(
                    rng.choice(
                        [fields] * 8
                        + [fields[:-1], fields + [""], fields + ["x"], header, []]
                    )
                )
            )
        contents.append(
            rng.choice(["", "\ufeff", newline, "\ufeff" + newline])
            + newline.join(lines)
            + rng.choice(["", newline])
        )
    contents += [None, "", contents[-1], contents[-1], contents[8]]
    ids = rng.sample([*range(-3, 200), 2**62], len(contents))
    return [
        (file_id, "export.csv", START, content)
        for file_id, content in zip(ids, contents)
    ]


def _make_devices() -> list[tuple]:
    sites = [1, 1, 1, 1, 2, 1, None, 2, 1, 2]
    intervals = [60, 0, None, -5, 2**31 - 1, 180, 60, 1, 60, 60]
    devices = [
        (name, site, None, interval, None)
        for name, site, interval in zip(NAMES, sites, intervals)
    ]
    return devices + [
        (name, 1, "T1", 60, date(2020, 1, 1))
        for name in ("logger", "steady", "never seen")
    ]


def _make_inspections(rng: random.Random) -> list[tuple]:
    names = [*NAMES, None, "unknown"]
    outcomes = [True, False, None]
    inspections = [
        (
            index,
            rng.choice(names),
            START + timedelta(hours=5 * index),
            rng.choice(outcomes),
        )
        for index in range(100)
    ]
    return inspections + inspections[::7]


def _make_filters() -> list[tuple]:
    names = [
        "avg_temp_por_dispositivo",
        "leituras_por_hora",
        "temp_max_min_por_dia",
        None,
        "",
        "LEITURAS_POR_HORA",
        "leituras_por_hora ",
        "temperature_readings",
    ]
    selections = [
        None,
        [],
        [None],
        ["unknown"],
        ["Lab 1", "Lab 1", None, "logger"],
        NAMES,
        ["steady"],
    ]
    day = date(2024, 2, 29)
    date_ranges = [
        None,
        [],
        [day],
        [day, day],
        [day, None],
        [date(2024, 3, 5), day],
        [day, day, day],
        [date(1900, 1, 31), date(9999, 12, 31)],
        [date(2001, 1, 1), date(2001, 2, 1)],
        [day, date(2024, 3, 2)],
    ]
    return [
        (index, names[index % 8], selections[index % 7], date_ranges[index % 10])
        for index in range(30)
    ]
