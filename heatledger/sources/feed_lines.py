"""Reassemble multiline CSV records from lines that were read in parallel.

A quote opens a quoted field only at the start of the field. A line that ends inside quotes continues to the
next unpaired quote, provided that quote closes the field properly, before a comma or line ending.
Otherwise the line remains a separate record, so a missing quote corrupts one record rather than the rest of the file.

Only lines with an unpaired quote, the *boundary candidates*, need to be examined. A candidate that cannot continue
a field always starts a record, so each chain of candidates up to the next such line is resolved independently.
"""

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr, inline, pandas_udf

from heatledger.functions import csv_text
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.scale.scratch import COMPACT_PARQUET_OPTIONS, materialize
from heatledger.scale.series import RunningAggregate, Series
from heatledger.scale.skew import join_lookup


def join_multiline_records(
    lines_df: DataFrame, num_fields: int, line_sep: str
) -> DataFrame:
    """Merge lines (``file_path, split_start, row, line``) into records (``file_path``, 1-based ``line_no``, ``line``).

    ``row`` must be consecutive within each input split. ``num_fields`` is the number of fields in the header,
    and ``line_sep`` is the separator used to split the lines.
    """
    numbered_df = _add_line_numbers(materialize(lines_df, **COMPACT_PARQUET_OPTIONS))
    record_lines_df = _find_multiline_records(numbered_df, num_fields).selectExpr(
        "file_path", "first_line", "explode(sequence(first_line, last_line)) AS line_no"
    )
    tagged_df = numbered_df.join(
        materialize(record_lines_df), ["file_path", "line_no"], "left"
    )
    multiline_df = (
        tagged_df.where("first_line IS NOT NULL")
        .groupBy("file_path", "first_line")
        .agg(
            *alias_expressions(
                line=array_join(
                    expr("sort_array(collect_list(struct(line_no, line))).line"),
                    line_sep,
                )
            )
        )
    )
    return (
        tagged_df.where("first_line IS NULL")
        .drop("first_line")
        .union(materialize(multiline_df))
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    splits_df = lines_df.groupBy("file_path", "split_start").agg(
        *alias_expressions(size="count(*)", last_row="max(row)")
    )
    splits_df = with_columns(
        splits_df,
        shift="sum(size) OVER (PARTITION BY file_path ORDER BY split_start) - last_row",
    )
    with_offsets_df = join_lookup(
        lines_df,
        materialize(splits_df),
        ["file_path", "split_start"],
        "inner",
        row_counts="size",
    )
    return with_offsets_df.selectExpr("file_path", "row + shift AS line_no", "line")


def _find_multiline_records(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each multiline record."""
    candidates_df = with_columns(
        lines_df.where(csv_text.has_unpaired_quote("line")),
        line=csv_text.without_return("line"),
    )
    valid_only_standalone = csv_text.is_flawless("line") & ~csv_text.is_flawless(
        "inside"
    )
    # Prepend a quote to parse the line as if it started inside a quoted field.
    candidates_df = with_columns(candidates_df, inside="""'"' || line""").select(
        "file_path",
        "line_no",
        *alias_expressions(
            opens=csv_text.leaves_quote_open("line"),
            continues=csv_text.closes_fields_properly("inside")
            & ~valid_only_standalone,
            reopens=csv_text.leaves_quote_open("inside"),
            commas_outside=csv_text.count_separators("line"),
            commas_inside=csv_text.count_separators("inside"),
        )
    )
    chained_df = Series.of(
        materialize(candidates_df), ["file_path"], "line_no"
    ).with_running(chain=RunningAggregate("max", "if(continues, 0, line_no)"))
    chains_df = chained_df.groupBy("file_path", "chain").agg(
        *alias_expressions(
            marks="sort_array(collect_list(struct(line_no, opens, continues, reopens, commas_outside, commas_inside)))"
        )
    )

    def resolve_chains(chains: pd.Series) -> pd.Series:
        return chains.map(
            lambda chain: list(_resolve_record_boundaries(chain, num_fields))
        )

    boundaries = pandas_udf(
        resolve_chains, "array<struct<first_line: bigint, last_line: bigint>>"
    )("marks")
    return chains_df.where("size(marks) > 1").select("file_path", inline(boundaries))


def _resolve_record_boundaries(
    candidates: Sequence[Mapping], num_fields: int
) -> Iterator[dict]:
    """Yield record line ranges. A closing line that could also open a record counts only if the field count matches."""
    first = last = 0
    while first < len(candidates):
        last = max(last, first + 1)
        while last < len(candidates) and candidates[last]["reopens"]:
            last += 1
        if candidates[first]["opens"] and last < len(candidates):
            num_commas = candidates[first]["commas_outside"] + sum(
                candidate["commas_inside"]
                for candidate in candidates[first + 1 : last + 1]
            )
            if num_commas == num_fields - 1 or not candidates[last]["opens"]:
                yield {
                    "first_line": candidates[first]["line_no"],
                    "last_line": candidates[last]["line_no"],
                }
                first = last
        first += 1
