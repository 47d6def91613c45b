"""Parsing delivered trip CSV files that arrive line by line.

Each delivered line is classified and split with built-in string and regex
expressions, so parsing runs inside whole-stage codegen with no Python per
row. Rules:

* one trailing carriage return is dropped; empty lines and header lines
  (the 17 column names joined by commas) are skipped;
* fields split at commas outside double quotes; a quoted field loses its
  enclosing quotes and a doubled quote inside becomes one;
* a line with an unterminated quote (an odd number of quotes) is malformed
  with reason ``quote``; a line that does not split into exactly 17 fields
  is malformed with reason ``field_count``;
* an empty unquoted field is null; text fields are kept exactly; the
  integer field is an optional minus and digits in int range, doubles are an
  optional minus, digits and an optional fraction, or NaN, Inf, -Inf;
  anything else is null without making the line malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RAW_COLUMNS, RAW_NAMES

HEADER_LINE = ",".join(RAW_NAMES)

# One field: runs without commas and quotes, and quoted runs, in any order.
# Possessive quantifiers keep long junk lines linear.
_FIELD = r'(?:[^",]++|"[^"]*+")*+'
# Applied to the line with a comma put in front, so every field, the first
# one included, is a comma followed by its text and no match is empty.
FIELD_TOKEN = rf",({_FIELD})"

INT_TEXT = r"^-?[0-9]+\z"
DOUBLE_TEXT = r"^(?:-?[0-9]+(?:\.[0-9]+)?|NaN|Inf|-Inf)\z"


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without one trailing CR), ``kind`` and ``fields``.

    ``kind`` is ``skip`` for blank and header lines, ``quote`` or
    ``field_count`` for malformed lines, else ``row``; ``fields`` holds the
    raw field tokens of a well-formed line.
    """
    text = _strip_cr(F.col("line"))
    with_text = lines.withColumn("text", text)
    quotes = F.length(F.col("text")) - F.length(F.regexp_replace(F.col("text"), '"', ""))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELD_TOKEN), 1)
    kind = (
        F.when((F.col("text") == "") | (F.col("text") == HEADER_LINE), F.lit("skip"))
        .when(F.pmod(quotes, F.lit(2)) == 1, F.lit("quote"))
        .when(F.size(F.col("fields")) != len(RAW_NAMES), F.lit("field_count"))
        .otherwise(F.lit("row"))
    )
    return with_text.withColumn("fields", fields).withColumn("kind", kind)


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return F.when(value.rlike(INT_TEXT), value.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        special = (
            F.when(value == "NaN", F.lit(float("nan")))
            .when(value == "Inf", F.lit(float("inf")))
            .when(value == "-Inf", F.lit(float("-inf")))
        )
        return F.when(value.rlike(DOUBLE_TEXT), F.coalesce(special, value.try_cast("double")))
    return value


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Typed raw rows (with file_name and line_no) from well-formed 17-field lines."""
    classified = classify_lines(lines).where(F.col("kind") == "row")
    with_vals = classified.select("file_name", "line_no", F.transform(F.col("fields"), _unquote_token).alias("_vals"))
    cols = [
        _typed(F.get(F.col("_vals"), i), dtype).alias(name) for i, (name, dtype) in enumerate(RAW_COLUMNS)
    ]
    return with_vals.select("file_name", "line_no", *cols)


def _unquote_token(tok: Column) -> Column:
    quoted = tok.startswith('"') & tok.endswith('"') & (F.length(tok) > 1)
    inner = F.regexp_replace(F.substr(tok, F.lit(2), F.length(tok) - 2), F.lit('""'), F.lit('"'))
    return F.when(tok == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(tok)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every delivered line with its ``kind`` and typed fields (null unless it is a row), split once."""
    values = classify_lines(lines).withColumn("_vals", F.transform(F.col("fields"), _unquote_token))
    is_row = F.col("kind") == "row"
    cols = [
        F.when(is_row, _typed(F.get(F.col("_vals"), i), dtype)).alias(name) for i, (name, dtype) in enumerate(RAW_COLUMNS)
    ]
    return values.select("file_name", "line_no", "kind", F.when(~is_row, F.col("line")).alias("line"), *cols)


def load_trip_csv(lines: DataFrame) -> DataFrame:
    """Delivered lines -> typed raw trip rows keyed by (file_name, line_no)."""
    return parse_trip_lines(lines)


def malformed_csv_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as one trip record, with the reason, for the quarantine."""
    classified = classify_lines(lines)
    return classified.where(F.col("kind").isin("quote", "field_count")).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def quality_report_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, skipped, malformed, parsed, valid, invalid, exceptions.

    One pass over the lines and one aggregation by file name (combined
    map-side); parsed rows are validated with the cleaning job's rules.
    """
    from ..operators.cleaning import is_valid_trip, normalize_trips

    classified = classify_lines(lines).withColumn("_vals", F.transform(F.col("fields"), _unquote_token))
    typed = classified.select(
        "file_name",
        "kind",
        *[_typed(F.get(F.col("_vals"), i), dtype).alias(name) for i, (name, dtype) in enumerate(RAW_COLUMNS)],
    )
    flags = normalize_trips(typed, keep=("file_name", "kind")).select(
        "file_name",
        "kind",
        ((F.col("kind") == "row") & is_valid_trip()).alias("ok"),
        ((F.col("kind") == "row") & ~F.col("parse_ok")).alias("exc"),
    )
    counts = flags.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "skip").alias("skipped"),
        F.count_if(F.col("kind").isin("quote", "field_count")).alias("malformed"),
        F.count_if(F.col("kind") == "row").alias("parsed"),
        F.count_if(F.col("ok")).alias("valid"),
        F.count_if(F.col("exc")).alias("exceptions"),
    )
    return counts.select(
        "file_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("lines", "skipped", "malformed", "parsed", "valid")],
        (F.col("parsed") - F.col("valid")).cast("bigint").alias("invalid"),
        F.col("exceptions").cast("bigint").alias("exceptions"),
    )


# Expected-result SQL (DuckDB dialect) stating what the delivered-line queries return.
_FIELD_RE2 = '(?:"(?:[^"]|"")*"|[^,"]*)'


def _classified_lines_sql() -> str:
    header = HEADER_LINE
    return f"""l AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM trip_csv_lines
), j AS (
  SELECT *, length(text) - length(replace(text, '"', '')) AS quotes,
         regexp_extract_all(',' || text, ',({_FIELD_RE2})', 1) AS f
  FROM l
), k AS (
  SELECT *, CASE
      WHEN text = '' OR text = '{header}' THEN 'skip'
      WHEN quotes % 2 = 1 THEN 'quote'
      WHEN NOT regexp_full_match(text, '{_FIELD_RE2}(?:,{_FIELD_RE2})*') THEN 'field_count'
      WHEN len(f) <> 17 THEN 'field_count'
      ELSE 'row' END AS kind
  FROM j
)"""


def _value_sql(i: int) -> str:
    v = f"f[{i + 1}]"
    return f"""(CASE WHEN {v} = '' THEN NULL WHEN starts_with({v}, '"')
      THEN replace({v}[2:length({v}) - 1], '""', '"') ELSE {v} END)"""


def _typed_sql(i: int, dtype: T.DataType) -> str:
    v = _value_sql(i)
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
    if isinstance(dtype, T.DoubleType):
        return (f"CASE WHEN {v} = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN {v} = 'Inf' THEN CAST('inf' AS DOUBLE) "
                f"WHEN {v} = '-Inf' THEN CAST('-inf' AS DOUBLE) "
                f"WHEN regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({v} AS DOUBLE) END")
    return v


def _parsed_rows_sql() -> str:
    cols = ",\n  ".join(f"{_typed_sql(i, dt)} AS {name}" for i, (name, dt) in enumerate(RAW_COLUMNS))
    return f"SELECT file_name, line_no,\n  {cols}\nFROM k WHERE kind = 'row'"


LOAD_TRIP_CSV_SQL = f"WITH {_classified_lines_sql()} {_parsed_rows_sql()}"

MALFORMED_CSV_LINES_SQL = f"""WITH {_classified_lines_sql()}
SELECT file_name, line_no, line, kind AS reason FROM k WHERE kind IN ('quote', 'field_count')"""


def _quality_by_file_sql() -> str:
    from ..operators.cleaning import TIME_TEXT_SQL

    return f"""WITH {_classified_lines_sql()},
rows AS ({_parsed_rows_sql()}),
typed AS (
  SELECT file_name,
    CASE WHEN regexp_matches(pickup_datetime_s, {TIME_TEXT_SQL})
         THEN try_strptime(pickup_datetime_s, '%Y-%m-%d %H:%M:%S') END AS p,
    CASE WHEN regexp_matches(dropoff_datetime_s, {TIME_TEXT_SQL})
         THEN try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') END AS d,
    coalesce(trip_distance, 0.0) AS dist, coalesce(fare_amount, 0.0) AS fa, coalesce(tip_amount, 0.0) AS ti
  FROM rows
), flags AS (
  SELECT file_name,
    count(*) AS parsed,
    count(*) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL AND p < d AND isfinite(dist) AND dist > 0
                     AND isfinite(fa) AND fa > 0 AND isfinite(ti) AND ti >= 0) AS valid,
    count(*) FILTER (WHERE p IS NULL OR d IS NULL) AS exceptions
  FROM typed GROUP BY file_name
), lines AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'skip') AS skipped,
         count(*) FILTER (WHERE kind IN ('quote', 'field_count')) AS malformed
  FROM k GROUP BY file_name
)
SELECT lines.file_name, lines, skipped, malformed, coalesce(parsed, 0) AS parsed, coalesce(valid, 0) AS valid,
       coalesce(parsed, 0) - coalesce(valid, 0) AS invalid, coalesce(exceptions, 0) AS exceptions
FROM lines LEFT JOIN flags USING (file_name)"""


QUALITY_REPORT_BY_FILE_SQL = _quality_by_file_sql()
