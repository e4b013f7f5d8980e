"""Test parsing functions and cleaning rules against hand-computed results. Corrupted fields are synthetic."""

import math
from datetime import datetime

import pytest

from heatledger.functions import parsing
from heatledger.operators import cleaning
from tests.compare import collect_sorted_rows

RECORDS_SCHEMA = (
    "seq_no bigint, device_id string, noted_date string, temp string, location string"
)
EXAMPLE_RECORDS = [
    (1, "A", "08-12-2018 09:30", "29", "In"),
    (2, "A", "08-12-2018 09:30", "31", "Out"),
    (3, "A", "08-12-2018 14:00", "81", "In"),
    (4, "A", "08-12-2018 14:00", "80", "in"),
    (5, "B", "09-12-2018 14:00", "0", "Out"),
    (6, "B", "09-12-2018 15:00", "-1", "Out"),
    (7, "B", "bad", "20", "In"),
    (8, "B", "09-12-2018 16:00", "abc", "In"),
    (9, "", "09-12-2018 17:00", "20", "In"),
]


def parse_texts(frame, parser, texts):
    return dict(
        collect_sorted_rows(
            frame(zip(texts), "text string").select(
                "text", parser("text").alias("value")
            )
        )
    )


def test_parse_number(frame):
    valid_cases = {
        "21.5": 21.5,
        " +021.50\t": 21.5,
        ".5": 0.5,
        "79.": 79.0,
        "3.02E+1": 30.2,
        "-iNf": -math.inf,
        "1e400": math.inf,
    }
    invalid_cases = dict.fromkeys(
        [
            "",
            "NaN",
            "21,5",
            "75.4F",
            "1d",
            "0x1p3",
            "2 3",
            "２４",
            ".",
            "1e",
            "1_0",
            "\xa05",
            "infinit",
        ]
    )
    assert (
        parse_texts(frame, parsing.parse_number, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_parse_time_reads_valid_day_first_dates_as_timezone_naive(frame):
    valid_cases = {
        "01-02-2024 03:04": datetime(2024, 2, 1, 3, 4),
        "29-02-2024 23:59": datetime(2024, 2, 29, 23, 59),
        "10-03-2024 02:30": datetime(2024, 3, 10, 2, 30),
        "10-10-1582 00:00": datetime(1582, 10, 10),
    }
    invalid_cases = dict.fromkeys(
        [
            "29-02-2023 10:00",
            "01-13-2024 10:00",
            "01-02-2024 24:00",
            "1-2-2024 3:04",
            "01-02-2024 03:04\n",
        ]
    )
    assert (
        parse_texts(frame, parsing.parse_time, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_date_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parsing.parse_time("text", ["HH:mm"])


def test_parse_name_matches_null_markers_exactly(frame):
    valid_names = {name: name for name in (" ", "Na", "NA ", "none", "0")}
    assert parse_texts(
        frame, parsing.parse_name, [*valid_names, "", *parsing.NULL_MARKERS]
    ) == valid_names | dict.fromkeys(["", *parsing.NULL_MARKERS])


def test_outliers_are_removed_before_deduplication(frame):
    assert collect_sorted_rows(
        cleaning.clean(frame(EXAMPLE_RECORDS, RECORDS_SCHEMA))
    ) == [
        (1, "A", datetime(2018, 12, 8, 9, 30), 29.0, "In"),
        (4, "A", datetime(2018, 12, 8, 14, 0), 80.0, None),
        (5, "B", datetime(2018, 12, 9, 14, 0), 0.0, "Out"),
    ]


def test_report_counts_each_record_once_in_any_order(frame):
    assert collect_sorted_rows(
        cleaning.summarise_cleaning(
            frame(EXAMPLE_RECORDS[::-1], RECORDS_SCHEMA).repartition(3)
        )
    ) == [(9, 3, 2, 1, 3, 33.3)]


@pytest.mark.parametrize("valid, percentage", [(1, 6.2), (3, 18.8)])
def test_yield_pct_rounds_half_to_even(frame, valid, percentage):
    records = [
        (i, f"device {i % valid}", "08-12-2018 09:30", "20", None) for i in range(16)
    ]
    assert (
        cleaning.summarise_cleaning(frame(records, RECORDS_SCHEMA)).first().yield_pct
        == percentage
    )


def test_cleaning_rules_are_configurable(frame):
    rules = cleaning.CleaningRules(
        low=-5, high=30, date_formats=(parsing.FEED_DATE_FORMAT, "dd.MM.yyyy")
    )
    records = frame(
        [
            *EXAMPLE_RECORDS,
            (10, "C", "24.12.2018", "3", None),
            (11, "C", "24x12x2018", "3", None),
        ],
        RECORDS_SCHEMA,
    )
    assert sorted(row.seq_no for row in cleaning.clean(records, rules).collect()) == [
        1,
        5,
        6,
        10,
    ]


def test_rejected_records_include_reason_and_kept_seq_no(frame):
    rejected_df = cleaning.get_rejected_records(
        frame(EXAMPLE_RECORDS, RECORDS_SCHEMA)
    ).select("seq_no", "reason", "bad_field", "kept_seq_no")
    assert collect_sorted_rows(rejected_df) == [
        (2, "duplicate", None, 1),
        (3, "outlier", "temp", None),
        (6, "outlier", "temp", None),
        (7, "missing", "noted_date", None),
        (8, "missing", "temp", None),
        (9, "missing", "room_id", None),
    ]
