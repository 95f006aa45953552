"""Parse uploaded CSV files, given as ``(file_name, file_text)`` rows, using each file's own header.

Spark's CSV source applies one header to all files in a read and cannot report which file was truncated. Uploads
differ in column order and quality, so they are parsed with regular expressions instead. All quantifiers are
possessive, which keeps matching linear and avoids stack overflows regardless of file or cell length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.columns import CSV_HEADERS
from millwright.functions.text import has_content, matches, strip
from millwright.operators.layout import prevent_filter_pushdown, alias_columns, spread

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A quote opens only at the start of a cell. If it never closes, the cell runs to the end of the file.
_CELL = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_CLOSED_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_CLOSED_RECORD = rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_BLANK_LINES = r"(?U:[^\S\n]*+\n)*+"

_LARGE_FILE_RECORDS = 5000


def audit_headers(files: DataFrame) -> DataFrame:
    """Report each file's index column count and its missing and extra columns."""
    severity = (
        F.when(F.size("missing_columns") > 0, "error")
        .when(F.size("extra_columns") > 0, "warning")
        .otherwise("ok")
    )
    return _with_header(files).select(
        "file_name",
        "index_columns",
        "missing_columns",
        "extra_columns",
        severity.alias("severity"),
    )


def split_files(files: DataFrame) -> DataFrame:
    """Return each file's header metadata, data ``records`` and, if it is unusable, a ``problem`` code.

    The code is the first that applies of ``unclosed_quote``, ``overlong_record``, ``empty`` and
    ``missing_columns``.
    """
    text = F.regexp_replace("file_text", _BYTE_ORDER_MARK, "")
    lines = F.when(F.col("file_text").contains('"'), matches(text, _RECORD)).otherwise(
        F.split(text, r"\r?\n")
    )
    lines_df = _with_header(spread(files, "file_name")).withColumn(
        "lines", F.filter(lines, has_content)
    )
    rejection_reason = (
        F.when(
            ~F.try_element_at("lines", F.lit(-1)).rlike(_CLOSED_RECORD),
            "unclosed_quote",
        )
        .when(
            F.exists("lines", lambda line: _count_cells(line) > F.size("header")),
            "overlong_record",
        )
        .when(F.size("lines") < 2, "empty")
        .when(F.size("missing_columns") > 0, "missing_columns")
    )
    split_df = lines_df.withColumns(
        {"problem": rejection_reason, "records": F.slice("lines", 2, F.size("lines"))}
    )
    return prevent_filter_pushdown(split_df.drop("file_text", "lines"))


def read_records(split_df: DataFrame) -> DataFrame:
    """Explode valid split files into one row per record, with string reading columns and ``extra_cells``.

    Empty cells and cells missing from short records are null.
    """
    valid_df = split_df.filter(F.isnull("problem"))
    is_large = F.size("records") > _LARGE_FILE_RECORDS
    columns = [
        "file_name",
        "positions",
        "extra_positions",
        F.posexplode("records").alias("index", "record"),
    ]
    # Repartition records from large files before the expensive cell parsing; small files skip the shuffle.
    large_file_records = (
        valid_df.filter(is_large).select(*columns).repartition("file_name", "index")
    )
    records = valid_df.filter(~is_large).select(*columns).union(large_file_records)

    def get_cell(position: Column) -> Column:
        cell = F.get("cells", position)
        return F.when(cell != "", cell)

    return records.withColumn("cells", _cells(F.col("record"))).select(
        "file_name",
        (F.col("index") + 1).alias("record_no"),
        *alias_columns(
            {
                name: get_cell(F.col("positions")[index])
                for index, name in enumerate(CSV_HEADERS)
            }
        ),
        F.transform("extra_positions", get_cell).alias("extra_cells"),
    )


def unusable_files(split_df: DataFrame) -> DataFrame:
    """Return the rejected files with their problem code and missing columns."""
    return split_df.filter(F.isnotnull("problem")).select(
        "file_name", "problem", "missing_columns"
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add the trimmed header names and metadata derived from them. Positions are zero-based."""
    first_record = F.regexp_extract(
        "file_text", rf"{_BYTE_ORDER_MARK}?+{_BLANK_LINES}({_RECORD})", 1
    )
    line = F.col("header_line")
    header = F.col("header")
    expected = F.lit(list(CSV_HEADERS.values()))
    names = F.when(
        has_content(line) & line.rlike(_CLOSED_RECORD), F.transform(_cells(line), strip)
    )

    def get_position(name: Column) -> Column:
        return F.array_position(header, name).cast("int") - 1

    def is_index(name: Column) -> Column:
        return name.rlike(r"(?i)\A(unnamed:|\z)")

    def is_extra(name: Column, position: Column) -> Column:
        return ~is_index(name) & (
            ~F.array_contains(expected, name) | (get_position(name) < position)
        )

    def get_position_if_extra(name: Column, position: Column) -> Column:
        return F.when(is_extra(name, position), position)

    return (
        files.withColumn("header_line", first_record)
        .withColumn("header", names.otherwise(F.array()))
        .withColumns(
            {
                "index_columns": F.size(F.filter(header, is_index)),
                "missing_columns": F.array_except(expected, header),
                "extra_columns": F.filter(header, is_extra),
                "positions": F.transform(expected, get_position),
                "extra_positions": F.array_compact(
                    F.transform(header, get_position_if_extra)
                ),
            }
        )
        .drop("header_line")
    )


def _count_cells(record: Column) -> Column:
    """Count cells as the number of unquoted commas plus one, which is far cheaper than splitting the record."""
    without_quoted = F.regexp_replace(record, rf'"(?<![^,]"){_INSIDE_QUOTES}"?', "")
    unquoted_text = F.when(record.contains('"'), without_quoted).otherwise(record)
    return (
        F.octet_length(unquoted_text)
        - F.octet_length(F.replace(unquoted_text, F.lit(",")))
        + 1
    )


def _cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""

    def unquote(cell: Column) -> Column:
        content = F.regexp_replace(cell, rf'\A"({_INSIDE_QUOTES})"', "$1")
        return F.when(
            cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(cell)

    raw_cells = matches(F.concat(record, F.lit(",")), rf"({_CELL}),", 1)
    return F.when(record.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(record, ",")
    )
