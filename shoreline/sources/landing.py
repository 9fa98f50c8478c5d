"""Files of a landing folder, rebuilt from landed lines, and their CSV parsing.

``landing_lines`` holds one row per text line of each landed file.  Parsing runs
per line as JVM expressions: a line is split into fields by one regular
expression that understands double-quoted fields and backslash escapes; the
header (line 1 of each file) is joined back to its data lines by file path.

Parsing rules: comma-separated; double quotes enclose a field; a backslash
escapes the next character; a trailing carriage return and a leading byte-order
mark are removed; blank lines are skipped; empty fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: either a quoted run (escapes allowed) or an unquoted run, each
# preceded by a comma (the line gets a leading comma, so every match consumes
# its separator and empty fields are never skipped).  Unrolled loops with possessive
# quantifiers keep the regex engine from recursing once per character.
FIELD_PATTERN = r',("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,"\\]*+(?:\\.[^,"\\]*+)*+)'


def clean_line(line: Column) -> Column:
    """Drop a trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r$", ""), r"^\x{FEFF}", "")


def split_fields(line: Column) -> Column:
    """Array of raw field texts of a CSV line (quotes and escapes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Unquote, turn escaped characters literal; an empty field is NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    value = F.regexp_replace(inner, r"\\(.)", "$1")
    return F.when(value == "", F.lit(None)).otherwise(value)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with cleaned text, raw fields and their count."""
    c = lines.select("file_path", "file_bytes", "modified_at", "line_no",
                     clean_line(F.col("line")).alias("text"))
    c = c.filter(F.trim(F.col("text")) != "")
    return c.withColumn("fields", split_fields(F.col("text"))).withColumn("n_fields", F.size("fields"))


def header_names(fields: Column) -> Column:
    """Names of a header's columns.  An empty name becomes ``column_`` and its place from 1; a name that
    occurred before in any case gets its place appended, as in ``email_4``."""
    names = F.transform(fields, lambda f, i: F.coalesce(field_value(f), F.concat(F.lit("column_"), (i + 1).cast("string"))))
    return F.transform(names, lambda name, i: F.when(
        F.exists(F.slice(names, F.lit(1), i), lambda earlier: F.lower(earlier) == F.lower(name)), F.concat(name, F.lit("_"), (i + 1).cast("string"))).otherwise(name))


def with_header(parsed: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) joined with their file's header field names."""
    headers = parsed.filter(F.col("line_no") == 1).select(
        "file_path", header_names(F.col("fields")).alias("header"))
    data = parsed.filter(F.col("line_no") > 1)
    return data.join(headers, "file_path")


def record_map(header: Column, fields: Column) -> Column:
    """Map of header name to field value."""
    return F.map_from_arrays(header, F.transform(fields, field_value))


def field(fields: Column, i: int) -> Column:
    """Value of the i-th (0-based) field, NULL when absent."""
    return field_value(F.get(fields, i))
