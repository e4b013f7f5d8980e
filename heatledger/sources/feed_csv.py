"""Read the sensor feed from a CSV file with a header, or a folder of files with the same header.

Spark's CSV reader cannot split files in multiline mode, and in that mode an unclosed quote consumes
the rest of the file. The feed is therefore read as text lines, which can be processed in parallel.
"""

import csv
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, every, when

from heatledger.functions.columns import (
    Expression,
    with_columns_no_inline,
    alias_expressions,
    with_columns,
)
from heatledger.functions.csv_text import (
    field_text,
    field_texts,
    leaves_quote_open,
    split_fields,
    without_return,
)
from heatledger.scale.scratch import materialize
from heatledger.schemas import HEADER_NAMES
from heatledger.sources.feed_lines import join_multiline_records
from heatledger.sources.files import Folder

_MAX_HEADER_LINES = 100
_MAX_HEADER_LENGTH = 2**20

# Matches an unquoted carriage return followed by more text.
_BARE_CR_PATTERN = re.compile(r'\A(?:"[^"]*"|[^"\r])*+\r+[^\r]')


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Return raw records with ``seq_no``, the four reading columns as strings, ``malformed_text`` and ``origin``.

    ``seq_no`` sorts in input order: by file path, then by position in the file. Blank lines are skipped.
    It uses a file index to reduce shuffle size; ``origin`` holds the same position with the full file path.
    Reading columns missing from the header are null, and extra columns are dropped.
    A record with more fields than the header, or with an unclosed quote, has null reading columns and its
    raw text in ``malformed_text``. Raises ValueError if the header cannot be parsed or differs between files.

    Line endings may be LF or CRLF, or bare CR if all files use it. Detecting bare CR loads a whole file into one task.
    """
    path = Folder(spark, path).require()
    lines_df = _read_lines(spark, path, "\n")
    first_lines = _read_first_lines(lines_df)
    if not _BARE_CR_PATTERN.match(first_lines[0]):
        return _read_records(lines_df, first_lines, "\n")
    _validate_cr_line_endings(lines_df)
    lines_df = _read_lines(spark, path, "\r")
    return _read_records(lines_df, _read_first_lines(lines_df), "\r")


def _read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    return spark.read.text(path, lineSep=line_sep).select(
        *alias_expressions(
            file_path="_metadata.file_path",
            split_start="_metadata.file_block_start",
            row="monotonically_increasing_id()",
            line="value",
        )
    )


def _validate_cr_line_endings(lines_df: DataFrame) -> None:
    """Reject mixed line endings: a CRLF file split on CR would look valid but have an LF in each first field."""
    first_splits_df = (
        _lines_to_records(lines_df)
        .filter("split_start = 0")
        .withColumn("lone", col("record").rlike(_BARE_CR_PATTERN.pattern))
    )
    files_df = first_splits_df.groupBy("file_path").agg(
        *alias_expressions(fits="min_by(lone, row) OR count(*) = 1")
    )
    if mismatch := files_df.filter("NOT fits").first():
        raise ValueError(
            f"The header of {mismatch.file_path} ends in another way than those of the feed's other files"
        )


def _read_records(
    lines_df: DataFrame, first_lines: list[str], line_sep: str
) -> DataFrame:
    header_text = first_lines[0]
    header = _parse_header(first_lines)
    single_line_by_file = _check_single_line_records(lines_df, header_text)
    if all(single_line_by_file.values()):
        records_df = _lines_to_records(lines_df).filter(col("record") != header_text)
        position_sql = "split_start, row"
    else:
        records_df = _drop_headers(
            _lines_to_records(join_multiline_records(lines_df, len(header), line_sep))
        )
        position_sql = "line_no"
    file_index = pa.table(
        {
            "file_path": pa.array(sorted(single_line_by_file), pa.string()),
            "file_no": np.arange(len(single_line_by_file)),
        }
    )
    numbered_df = records_df.join(
        broadcast(lines_df.sparkSession.createDataFrame(file_index)),
        "file_path",
        "left",
    )
    sequenced_df = with_columns(
        numbered_df,
        seq_no=f"struct(file_no, {position_sql})",
        origin=f"struct(file_path, {position_sql})",
    )
    return _conform_records(sequenced_df, header)


def _lines_to_records(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("record", without_return("line")).filter(
        "trim(record) != ''"
    )


def _read_first_lines(lines_df: DataFrame) -> list[str]:
    """Return the leading non-blank lines of one input file, up to the header size limits."""
    truncated_df = _lines_to_records(lines_df).selectExpr(
        f"left(record, {_MAX_HEADER_LENGTH})"
    )
    return [line for (line,) in truncated_df.take(_MAX_HEADER_LINES)] or [""]


def _parse_header(first_lines: list[str]) -> list[str]:
    try:
        return next(csv.reader((f"{line}\n" for line in first_lines), strict=True))
    except csv.Error as error:
        raise ValueError(f"Cannot read the feed's header: {error}") from error


def _check_single_line_records(
    lines_df: DataFrame, header_text: str
) -> dict[str, bool]:
    """Return, for each file, whether no line ends inside quotes and the header appears on the first line only."""
    records_df = _lines_to_records(lines_df)
    flagged_df = with_columns(
        records_df,
        is_header=col("record") == header_text,
        opens=leaves_quote_open("record"),
    )
    splits_df = flagged_df.groupBy("file_path", "split_start").agg(
        *alias_expressions(
            regular="""NOT any(opens)
        AND if(split_start = 0, count_if(is_header) = 1 AND min_by(is_header, row), NOT any(is_header))"""
        )
    )
    return dict(splits_df.groupBy("file_path").agg(every("regular")).collect())


def _drop_headers(records_df: DataFrame) -> DataFrame:
    join_keys = ["file_path", "line_no"]
    headers_df = materialize(
        records_df.groupBy("file_path").agg(*alias_expressions(line_no="min(line_no)"))
    )
    header_names_df = (
        records_df.join(headers_df, join_keys)
        .withColumn("fields", split_fields("record"))
        .select(field_texts("fields"))
    )
    if len(distinct_headers := header_names_df.distinct().take(2)) > 1:
        raise ValueError(
            f"The feed's files differ in their header: {distinct_headers[0][0]} and {distinct_headers[1][0]}"
        )
    return records_df.join(headers_df, join_keys, "left_anti")


def _conform_records(records_df: DataFrame, header: list[str]) -> DataFrame:
    parsed_df = with_columns_no_inline(
        records_df, fields=split_fields("record"), unclosed=leaves_quote_open("record")
    )
    flagged_df = with_columns(
        parsed_df, malformed=f"unclosed OR size(fields) > {len(header)}"
    )

    def extract_field(aliases: tuple[str, ...]) -> Expression:
        indices = [header.index(name) for name in aliases if name in header]
        return (
            when(~col("malformed"), field_text(f"get(fields, {indices[0]})"))
            if indices
            else "string(NULL)"
        )

    columns = {
        column: extract_field(aliases) for column, aliases in HEADER_NAMES.items()
    }
    return flagged_df.select(
        "seq_no",
        *alias_expressions(**columns, malformed_text="if(malformed, record, NULL)"),
        "origin",
    )
