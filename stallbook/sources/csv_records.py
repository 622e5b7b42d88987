"""Parse CSV files into typed rows, keeping the original text and reason for each rejected record.

Quoted fields may contain newlines, but Spark's multiline reader uses one task per file regardless
of size. Files are therefore read as lines, in blocks (input splits), over two passes. The first
finds each file's header and counts quote marks to detect blocks that start inside a quoted field.
The second parses the records, grouping only the lines that belong to multiline records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stallbook.functions import csv_syntax
from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators.sets import union_all
from stallbook.schema import RAW, TEXT, Table
from stallbook.scratch import cached
from stallbook.session import create_local_df
from stallbook.sources.files import escape_glob

UNKNOWN_TABLE = Table("raw", "unknown", {})
"""Placeholder for files whose directory doesn't map to a raw table."""

# Spark stores the partition ID in the upper bits and the row number within it in the lower 33.
_LINE_NO = "monotonically_increasing_id() % shiftleft(1L, 33) AS line_no"
_IS_HEADER = "(block = 0 AND line_no = first_line_no)"
_FILE_COLUMNS = ("file_path", "file_reason", "is_crlf")
_FILE_WINDOW = "OVER (PARTITION BY file ORDER BY block)"
_BLOCK_WINDOW = "OVER (PARTITION BY file, block ORDER BY line_no)"


def read_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read one row per ``line``, with its source ``file`` and ``block`` offset."""
    return reader.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def read_numbered_lines(
    spark: SparkSession, root: str, relative_paths: Sequence[str]
) -> DataFrame:
    """Read the lines of ``<root>/<table>/<name>`` files, adding ``table_name`` and ``line_no``.

    After ``prepare_session``, blocks and line numbers are stable across passes. Each table is
    scanned separately, so filtering on one table doesn't open the other tables' files.
    """
    paths_by_table: dict[str, list[str]] = {}
    for path in relative_paths:
        table = RAW.get(path.partition("/")[0], UNKNOWN_TABLE)
        paths_by_table.setdefault(table.name, []).append(escape_glob(f"{root}/{path}"))
    return union_all(
        read_lines(spark.read, table_paths)
        .selectExpr("*", _LINE_NO)
        .selectExpr("*", f"'{table_name}' AS table_name")
        for table_name, table_paths in paths_by_table.items()
    )


@contextmanager
def lines_of_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached ``read_lines`` micro-batch with the columns of ``read_numbered_lines``.

    A micro-batch may contain lines from multiple tables.
    """
    parent_dir = "substring_index(substring_index(file, '/', -2), '/', 1)"
    table_name = f"if({parent_dir} IN {tuple(RAW)}, {parent_dir}, '{UNKNOWN_TABLE.name}') AS table_name"
    with cached(batch.selectExpr("*", _LINE_NO, table_name)) as lines:
        yield lines


def describe_blocks(lines: DataFrame, source_paths: Mapping[str, str]) -> DataFrame:
    """Compute file metadata and quote context for each block (first pass).

    ``file_reason`` is set when the entire file is rejected. ``spans_lines`` flags blocks that may
    contain part of a multiline record. ``source_paths`` maps each input ``<table>/<name>`` to the
    ``file_path`` to report.
    """
    marks = "sort_array(collect_list(struct(line_no, mark)) FILTER (WHERE mark IS NOT NULL)).mark"
    agg_exprs = aliased_exprs(
        block_lines="count(*)",
        first_line_no="min(line_no)",
        first_line="min_by(line, line_no)",
        marks=f"array_join({marks}, '')",
    )
    blocks = (
        _with_quote_marks(lines).groupBy("table_name", "file", "block").agg(*agg_exprs)
    )
    header_checks = " ".join(
        f"WHEN '{name}' THEN {_header_error_sql(RAW[name])}" for name in RAW
    )
    paths_df = create_local_df(
        lines.sparkSession, list(source_paths.items()), "name string, file_path string"
    )
    return (
        _with_quote_context(blocks)
        .selectExpr("*", f"first(first_line) {_FILE_WINDOW} AS header")
        .selectExpr(
            "* EXCEPT (first_line, marks, header)",
            "marks <> '' OR marks_before % 2 <> parity_behind AS spans_lines",
            "substring_index(file, '/', -2) AS name",
            f"CASE table_name {header_checks} ELSE 'unknown_folder' END AS file_reason",
            r"endswith(header, '\r') AS is_crlf",
        )
        .join(paths_df, "name")
        .drop("name")
    )


def parse_table(
    lines: DataFrame, blocks: DataFrame, table: Table, spans_lines: bool
) -> DataFrame:
    """Parse a table's records into typed columns with ``file_path`` and ``line_cnt`` (second pass).

    Rejected records also have a ``record_text`` and a ``reason``: unknown_folder, bad_header,
    bad_quoting, field_count or bad_value. ``spans_lines`` must be true if it is true for any of the
    table's blocks. When it is false, no lines are shuffled.
    """
    table_filter = f"table_name = '{table.name}'"
    joined = lines.filter(table_filter).join(
        blocks.filter(table_filter).drop("table_name"), ["file", "block"]
    )
    records = _single_line_records(joined.filter("NOT spans_lines"))
    if spans_lines:
        records = records.union(
            _assemble_multiline_records(joined.filter("spans_lines"))
        )
    return _parse_records(records, table)


def _header_error_sql(table: Table) -> str:
    return f"if({csv_syntax.is_header('header', table.columns)}, NULL, 'bad_header')"


def _with_quote_marks(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*", f"{csv_syntax.classify_quote_boundary('line')} AS mark"
    )


def _with_quote_context(blocks: DataFrame) -> DataFrame:
    """Add each block's ``marks_before`` and the nearest ``record_boundary_parity`` on each side."""
    ltrimmed = f"trim(LEADING '{csv_syntax.EITHER}' FROM marks)"
    rtrimmed = f"trim(TRAILING '{csv_syntax.EITHER}' FROM marks)"
    first_position = f"marks_before + length(marks) - length({ltrimmed}) + 1"
    first_parity = csv_syntax.record_boundary_parity(
        f"left({ltrimmed}, 1)", first_position
    )
    last_parity = csv_syntax.record_boundary_parity(
        f"right({rtrimmed}, 1)", f"marks_before + length({rtrimmed})"
    )
    eof_parity = "sum(length(marks)) OVER (PARTITION BY file) % 2"
    marks_before = f"sum(length(marks)) {_FILE_WINDOW} - length(marks)"
    return blocks.selectExpr("*", f"{marks_before} AS marks_before").selectExpr(
        "*",
        f"coalesce(lag({last_parity}) IGNORE NULLS {_FILE_WINDOW}, 0) AS parity_behind",
        f"coalesce(lead({first_parity}) IGNORE NULLS {_FILE_WINDOW}, {eof_parity}) AS parity_ahead",
    )


def _single_line_records(lines: DataFrame) -> DataFrame:
    return lines.filter(f"NOT {_IS_HEADER}").selectExpr(
        *_FILE_COLUMNS, "line AS text", "1L AS line_cnt"
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records using quote parity.

    A record continues onto the next line only if the nearest marks on both sides indicate an open
    quoted field. They disagree only around malformed quoting. Those lines become separate records,
    so an unterminated field doesn't consume the records after it.
    """
    parity = csv_syntax.record_boundary_parity("mark", "marks")
    prev_parity = (
        f"coalesce(last({parity}) IGNORE NULLS {_BLOCK_WINDOW}, parity_behind)"
    )
    next_parity = f"coalesce(lead({parity}) IGNORE NULLS {_BLOCK_WINDOW}, parity_ahead)"
    # Identify each multiline record by the ordinal of its opening quote mark.
    span_id = "CASE WHEN continues THEN marks WHEN mark IS NOT NULL THEN marks - 1 END"
    lines = (
        _with_quote_marks(lines)
        .selectExpr("*", f"marks_before + count(mark) {_BLOCK_WINDOW} AS marks")
        .selectExpr(
            "*", f"marks % 2 NOT IN ({prev_parity}, {next_parity}) AS continues"
        )
        .selectExpr("*", f"{span_id} AS span")
    )
    text = (
        r"array_join(sort_array(collect_list(struct(block, line_no, line))).line, '\n')"
    )
    multiline_records = (
        lines.filter("span IS NOT NULL")
        .groupBy(*_FILE_COLUMNS, "span")
        .agg(
            *aliased_exprs(
                is_header=f"bool_or({_IS_HEADER})", text=text, line_cnt="count(*)"
            )
        )
        .filter("NOT is_header")
        .drop("span", "is_header")
    )
    return _single_line_records(lines.filter("span IS NULL")).unionByName(
        multiline_records
    )


def _parse_records(records: DataFrame, table: Table) -> DataFrame:
    column_exprs, parse_error_conditions = [], []
    for position, (name, sql_type) in enumerate(table.types.items()):
        field = f"get(fields, {position})"
        if sql_type == TEXT:
            column_exprs.append(f"{csv_syntax.parse_field_text(field)} AS {name}")
        else:
            column_exprs.append(
                f"{csv_syntax.parse_field_value(field, sql_type)} AS {name}"
            )
            parse_error_conditions.append(
                f"{name} IS NULL AND NOT {csv_syntax.is_empty(field)}"
            )
    reason = f"""
        CASE
            WHEN file_reason IS NOT NULL THEN file_reason
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN size(fields) <> {len(table.types)} THEN 'field_count'
            WHEN {" OR ".join(parse_error_conditions) or "FALSE"} THEN 'bad_value'
        END
    """
    return (
        records.selectExpr(
            "*", r"if(is_crlf, regexp_replace(text, r'\r\z', ''), text) AS record"
        )
        .selectExpr("*", f"{csv_syntax.split_fields('record')} AS fields")
        .selectExpr("*", *column_exprs)
        .selectExpr(
            "file_path", *table.columns, "line_cnt", "record", f"{reason} AS reason"
        )
        .selectExpr("* EXCEPT (record)", "nvl2(reason, record, NULL) AS record_text")
    )
