"""Parser for broker CSV exports, where title lines precede the account number and header.

Column order varies between files, which Spark's CSV reader cannot handle. Instead, each file is
kept in a single row and parsed into an array of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)

from ledgerflow.operators.relational import ensure_parallelism
from ledgerflow.sources.inbox import BROKER_EXPORT_KIND, filter_by_kind

# Export layout: 1-based line numbers of the account number and header, and expected header names.
ACCOUNT_LINE = 3
ACCOUNT_NUMBER_PATTERN = "[0-9]{11}"
HEADER_LINE = 5
DEFAULT_SEPARATOR = ";"
HEADERS = {
    "date_text": "Date",
    "label": "Opération",
    "name": "Valeur",
    "isin": "ISIN",
    "quantity_text": "Quantité",
    "net_text": "Montant Net",
    "fees_text": "Frais",
}

# Matches the quoted part of a field. An unterminated quote extends to the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def _split_csv_line(line: Column, separator: str) -> Column:
    """Split a CSV line into unquoted fields, converting empty fields to null."""
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    raw_fields = regexp_extract_all(
        concat(lit(separator), line),
        lit(f"{escaped_sep}((?:{_QUOTED_FIELD_PATTERN})?[^{escaped_sep}]*)"),
    )

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, f"(?s)^{_QUOTED_FIELD_PATTERN}(.*)", group)
            for group in (1, 2)
        )
        unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
        return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))

    return transform(raw_fields, unquote)


def _parse_data_lines(lines: Column, field_indices: Column, separator: str) -> Column:
    """Parse each non-empty data line into its line number and the fields at ``field_indices``."""

    def parse_line(text: Column, index: Column) -> Column:
        line = struct(
            (index + 1).alias("line"), _split_csv_line(text, separator).alias("cells")
        )
        return when((index >= HEADER_LINE) & (text != ""), line)

    def select_fields(line: Column) -> Column:
        fields = line["cells"]
        named_fields = (
            get(fields, field_indices[index]).alias(name)
            for index, name in enumerate(HEADERS)
        )
        return struct(line["line"].alias("line"), *named_fields)

    return transform(array_compact(transform(lines, parse_line)), select_fields)


def parse_exports(files_df: DataFrame, separator: str = DEFAULT_SEPARATOR) -> DataFrame:
    """Parse each CSV file into one row, replacing ``content`` with ``account_id`` and ``lines``.

    ``complete`` indicates whether the header contains all required columns.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"the separator must be one character and no quote, not {separator!r}"
        )
    lines = col("_lines")
    field_indices = col("_places")
    account_number = regexp_extract(
        get(lines, ACCOUNT_LINE - 1), ACCOUNT_NUMBER_PATTERN, 0
    )
    header_indices = transform(
        lit(list(HEADERS.values())),
        lambda header: (array_position("_header", header) - 1).cast("int"),
    )
    return (
        ensure_parallelism(filter_by_kind(files_df, BROKER_EXPORT_KIND))
        .withColumn("_lines", split(coalesce("content", lit("")), r"\r?\n"))
        .withColumn("_header", _split_csv_line(get(lines, HEADER_LINE - 1), separator))
        .withColumn("_places", header_indices)
        .withColumns(
            {
                "complete": (array_min(field_indices) >= 0).eqNullSafe(True),
                "account_id": account_number.try_cast("bigint"),
                "lines": _parse_data_lines(lines, field_indices, separator),
            }
        )
        .drop("content", "_lines", "_header", "_places")
    )


def explode_lines(parsed_df: DataFrame, lines_column: str = "lines") -> DataFrame:
    """Explode ``lines_column`` into one row per line, keeping the file, owner and account ids."""
    exploded_df = parsed_df.selectExpr(
        "file_id", "owner_id", "account_id", f"inline_outer({lines_column})"
    )
    leading_columns = ["file_id", "line", "owner_id", "account_id"]
    other_columns = [
        name for name in exploded_df.columns if name not in leading_columns
    ]
    return exploded_df.filter("line IS NOT NULL").select(
        *leading_columns, *other_columns
    )
