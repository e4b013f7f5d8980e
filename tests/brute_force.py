"""Pure-Python reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from heatledger.functions.parsing import NULL_MARKERS

COLUMN_SOURCES = {
    "device_id": ["room_id/id", "device_id"],
    "noted_date": ["noted_date"],
    "temp": ["temp"],
    "location": ["out/in", "location"],
}


def group_rows(rows, key) -> dict:
    """Group rows into lists by ``key(row)``."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_valid_reading(device_id, noted_date, temp, location):
    """Parse raw string fields into a typed reading, or return None if they are invalid."""
    if (
        not device_id
        or device_id in NULL_MARKERS
        or not re.fullmatch(r"\d\d-\d\d-\d{4} \d\d:\d\d", noted_date or "", re.ASCII)
    ):
        return None
    if not (temp or "").isascii():
        return None
    try:
        reading = (
            device_id,
            datetime.strptime(noted_date, "%d-%m-%Y %H:%M"),
            float(temp),
        )
    except (TypeError, ValueError):
        return None
    return (
        (*reading, location if location in ("In", "Out") else None)
        if 0 <= reading[2] <= 80
        else None
    )


def parse_export(content):
    """Parse an export into (header, records) with the standard library CSV reader."""
    lines = [
        fields
        for fields in csv.reader(
            io.StringIO((content or "").removeprefix("\ufeff"), newline="")
        )
        if fields
    ]
    return (lines[0], lines[1:]) if lines else ([], [])


def conform_exports(files):
    """Yield (file_id, record_no, four raw values, malformed) for every record, in load order."""
    for file_id, _, _, content in sorted(files):
        header, records = parse_export(content)
        column_indices = [
            next((header.index(name) for name in aliases if name in header), None)
            for aliases in COLUMN_SOURCES.values()
        ]
        for record_no, fields in enumerate(records, 1):
            malformed = len(fields) > len(header)
            raw_values = [
                None if malformed else dict(enumerate(fields)).get(index) or None
                for index in column_indices
            ]
            yield file_id, record_no, *raw_values, malformed


def expected_audit_rows(files):
    """Yield the expected audit row for each export."""
    for file in files:
        file_id, content = file[0], file[3]
        header, records = parse_export(content)[0], list(conform_exports([file]))
        missing_columns = ",".join(
            column
            for column, aliases in COLUMN_SOURCES.items()
            if not set(aliases) & set(header)
        )
        first_file_id = min(other[0] for other in files if other[3] == content)
        valid_count = sum(
            parse_valid_reading(*record[2:6]) is not None for record in records
        )
        duplicate_of = first_file_id if content and first_file_id < file_id else None
        yield file_id, missing_columns, len(records), sum(
            record[6] for record in records
        ), valid_count, duplicate_of


def expected_loaded_rows(files):
    """Return (id, *reading, file_id) for every row that loading the exports should store."""
    first_by_key = {}
    for file_id, _, *raw_values, _ in conform_exports(files):
        reading = parse_valid_reading(*raw_values)
        if reading and len(reading[0]) <= 50:
            first_by_key.setdefault(reading[:2], (*reading, file_id))
    return [(row_id, *row) for row_id, row in enumerate(first_by_key.values(), 1)]


def thinned(readings):
    """Yield each reading retained by deadband filtering, with the reason it was retained."""
    for rows in group_rows(readings, lambda row: row[1]).values():
        last_emitted = None
        for _, duplicates in sorted(group_rows(rows, lambda row: row[2]).items()):
            row = min(duplicates)
            if last_emitted is None:
                reason = "first"
            elif abs(Decimal(str(row[3])) - Decimal(str(last_emitted[3]))) >= Decimal(
                "0.5"
            ):
                reason = "change"
            elif row[2] - last_emitted[2] >= timedelta(hours=6):
                reason = "heartbeat"
            else:
                continue
            last_emitted = row
            yield *row[:4], reason


def compute_sigma_clipped_stats(readings):
    """Yield each device's statistics after iterative sigma clipping."""
    for device_id, rows in group_rows(readings, lambda row: row[1]).items():
        temps, iterations = [row[3] for row in rows], 0
        while True:
            mean, max_deviation = (
                statistics.fmean(temps),
                3 * statistics.pstdev(temps) + 1e-6,
            )
            inliers = [temp for temp in temps if abs(temp - mean) <= max_deviation]
            if len(inliers) == len(temps):
                break
            temps, iterations = inliers, iterations + 1
        yield device_id, len(rows), len(temps), iterations, mean, min(temps), max(temps)


def suggest_name_matches(stored_names, registered_names):
    """Yield the fuzzy match result for each unregistered name by comparing it with every registered name."""

    def normalize(name):
        return " ".join(unicodedata.normalize("NFKC", name).lower().split())

    def levenshtein(left, right):
        row = range(len(right) + 1)
        for i, left_char in enumerate(left, 1):
            previous_row, row = row, [i]
            for j, right_char in enumerate(right):
                row.append(
                    min(
                        row[-1] + 1,
                        previous_row[j + 1] + 1,
                        previous_row[j] + (left_char != right_char),
                    )
                )
        return row[-1]

    for name, count in Counter(stored_names).items():
        if name not in registered_names:
            by_distance = group_rows(
                registered_names,
                lambda candidate: levenshtein(normalize(name), normalize(candidate)),
            )
            distance = min(by_distance.keys() & {0, 1}, default=None)
            nearest = by_distance.get(distance, [])
            yield name, count, distance, len(nearest), (
                nearest[0] if len(nearest) == 1 else None
            )
