"""Test the CSV feed and gateway export readers. All files, including malformed ones, are synthetic."""

import csv
import gzip
import random

import pytest

from heatledger.plans import feed
from heatledger.schemas import READING_COLUMNS
from heatledger.session import settings
from heatledger.sources import tables
from heatledger.sources.feed_csv import read_feed
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows

HEADER = ["id", "room_id/id", "noted_date", "temp", "out/in"]
LINE_BREAKS = [
    "two\nlines",
    "plain",
    "two\rlines",
    "two\r\nlines",
    "\n",
    "a\n\n \nb,\n",
    '"\n"',
]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "5000",
    "spark.sql.files.openCostInBytes": "1",
}


def read_feed_in_order(spark, path, *columns):
    return [
        tuple(row)
        for row in read_feed(spark, str(path))
        .orderBy("seq_no")
        .select(*columns)
        .collect()
    ]


def test_feed_is_ordered_by_path_and_line_across_splits(spark, tmp_path):
    row_counts = {"a.csv": 30, "b.csv": 3000, "c.csv.gz": 200, "d.csv": 900}
    for name, row_count in row_counts.items():
        with (gzip.open if name.endswith(".gz") else open)(
            tmp_path / name, "wt", newline=""
        ) as file:
            csv.writer(file).writerows(
                [HEADER, *[["m", name, "", line, ""] for line in range(row_count)]]
            )
    with settings(spark, SMALL_SPLITS_CONF):
        assert read_feed(spark, str(tmp_path)).rdd.getNumPartitions() > len(row_counts)
        actual = read_feed_in_order(spark, tmp_path, "device_id", "temp")
    assert actual == [
        (name, str(line))
        for name, row_count in row_counts.items()
        for line in range(row_count)
    ]


@pytest.mark.parametrize(
    "names", [[" padded ", 'a "b", c', "back\\slash", "#hash", "🌡"], LINE_BREAKS]
)
@pytest.mark.parametrize(
    "encoding, line_end", [("utf-8", "\n"), ("utf-8-sig", "\r\n"), ("utf-8", "\r")]
)
def test_feed_preserves_field_values(spark, tmp_path, names, encoding, line_end):
    with open(tmp_path / "feed.csv", "w", encoding=encoding, newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows([["room_id/id", "out/in"], *[[name, "In"] for name in names]])
    assert read_feed_in_order(spark, tmp_path / "feed.csv", *READING_COLUMNS) == [
        (name, None, None, "In") for name in names
    ]


def test_feed_records_with_too_many_fields_are_malformed(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "device_id,temp,Location,extra\nA,21,5,In,x\n\nB\nC,20,In,x\n"
    )
    assert read_feed_in_order(
        spark, tmp_path, "device_id", "temp", "location", "malformed_text"
    ) == [
        (None, None, None, "A,21,5,In,x"),
        ("B", None, None, None),
        ("C", "20", None, None),
    ]


def test_files_with_unescaped_quotes_or_multiline_fields_are_splittable(
    spark, tmp_path
):
    names = [f'5" pipe {i}' for i in range(4_000)]
    (tmp_path / "stray.csv").write_text("\n".join(["device_id", *names]))
    multiline_value = "across\nsplit borders " * 1_000
    (tmp_path / "breaks.csv").write_text(
        "\n".join(["device_id", *names, f'"{multiline_value}"', *names])
    )
    with settings(spark, SMALL_SPLITS_CONF):
        for file_name, expected in {
            "stray.csv": names,
            "breaks.csv": [*names, multiline_value, *names],
        }.items():
            records = read_feed(spark, str(tmp_path / file_name))
            assert records.selectExpr("spark_partition_id()").distinct().count() > 5
            assert [
                row.device_id for row in records.orderBy("seq_no").collect()
            ] == expected


def test_unclosed_quotes_do_not_drop_valid_records(spark, tmp_path, as_if_huge):
    rng = random.Random(0)
    malformed_line = 'x,"Lab,01-03-2024 10:00,20,In'
    expected = []
    names = ["plain"] * 5 + [
        *LINE_BREAKS,
        ",starts with a comma",
        "\nstarts with a break",
        'a "b", c',
        '"',
    ]
    with open(tmp_path / "feed.csv", "w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(HEADER)
        for i in range(1_500):
            if rng.random() < 0.15 or i == 1_499:
                file.write(f"{malformed_line}\r\n")
                expected.append((None, None, malformed_line))
            else:
                expected.append((rng.choice(names), rng.choice([str(i), "2\n0"]), None))
                writer.writerow(
                    [
                        rng.choice(["m", "a\nb"]),
                        expected[-1][0],
                        "",
                        expected[-1][1],
                        "In",
                    ]
                )
    with settings(spark, SMALL_SPLITS_CONF):
        assert (
            read_feed_in_order(
                spark, tmp_path / "feed.csv", "device_id", "temp", "malformed_text"
            )
            == expected
        )


def test_only_first_record_of_each_file_is_treated_as_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ndevice_id,temp\nA,1\ndevice_id,temp\n")
    (tmp_path / "b.csv").write_text('"device_id",temp\r\nB,2\r\n')
    assert read_feed_in_order(spark, tmp_path, "device_id", "temp") == [
        ("A", "1"),
        ("device_id", "temp"),
        ("B", "2"),
    ]


@pytest.mark.parametrize("content", ["", ",".join(HEADER)])
def test_feed_without_records(spark, tmp_path, content):
    (tmp_path / "feed.csv").write_text(content)
    assert read_feed_in_order(spark, tmp_path, *READING_COLUMNS) == []


@pytest.mark.parametrize("line_ends", [("\r", "\r\n"), ("\r\n", "\r"), ("\r", "\n")])
def test_feed_rejects_mixing_cr_with_other_line_endings(spark, tmp_path, line_ends):
    for row_count, line_end in zip((20, 2), line_ends):
        (tmp_path / f"{row_count}.csv").write_text(
            line_end.join(["device_id,temp", *["A,1"] * row_count]), newline=""
        )
    with pytest.raises(ValueError, match="header"):
        read_feed_in_order(spark, tmp_path, "device_id")


def test_feed_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("device_id,temp\nA,1\n")
    (tmp_path / "b.csv").write_text("temp,device_id\n2,B\n")
    with pytest.raises(Exception, match="header"):
        read_feed_in_order(spark, tmp_path, "device_id")


@pytest.fixture(params=["odd", "sample"])
def exports(request, spark, odd_folder, data_root):
    folder = odd_folder if request.param == "odd" else f"{data_root}/sf0.01"
    return folder, collect_sorted_rows(tables.export_files(spark, folder))


def test_export_parsing_matches_python_csv_module(spark, exports):
    folder, files = exports
    assert_same_rows(
        feed.conform_export_records(spark, folder), brute_force.conform_exports(files)
    )


def test_export_audit(spark, exports):
    folder, files = exports
    assert_same_rows(
        feed.export_file_audit(spark, folder), brute_force.expected_audit_rows(files)
    )
