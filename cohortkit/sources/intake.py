"""The raw intake folder, one row per text line: file routing, CSV parsing,
typing and validation.

The folder arrives as a table ``(file_name, line_no, line)``. Files are chosen
by a case-sensitive name suffix and by a marker in their header line; each data
line is split into fields by a quote-aware regular expression, matched to the
header's column names, typed, and either accepted or quarantined with a reason.
All of it is built from Spark SQL functions, so lines never pass through Python.

Data lines meet their file's header through an equi-join on ``file_name``. The
header side has one row per file; adaptive execution broadcasts it when it is
small and otherwise splits a file with a very large share of the lines across
tasks (skew-join handling), so no file lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import cleaning as C

# One CSV field at a time, each led by its comma (the line gets one in front):
# a double-quoted field (doubled quotes inside), or a run of non-comma
# characters. Every match consumes its comma, so an empty field never yields an
# empty match that would make the scan skip the next separator. Possessive
# quantifiers keep long lines cheap.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
# A plain decimal number (no spaces), optional sign and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

STAY_MARKER = "trt_adt"
REGISTRATION_MARKER = "gender"
DEFAULT_SUFFIX = "csv"

# Target columns of a stay file and how each field is typed.
STAY_FIELDS = [
    ("id", "bigint"), ("date_of_admission", "date"), ("date_of_discharge", "date"),
    ("medical_history_dia", "int"), ("medical_history_hbp", "text"), ("medical_history_ren", "int"),
    ("medical_history_tum", "int"), ("medical_history_sud", "int"), ("medical_history_anx", "int"),
    ("medical_history_mood", "int"), ("trt_adt", "int"), ("trt_ssr", "int"), ("trt_the", "int"),
    ("trt_anx", "int"), ("trt_con", "int"), ("trt_oth", "int"), ("symptom_1", "int"), ("symptom_2", "int"),
    ("symptom_3", "int"), ("cgis_adm", "int"), ("cgis_dis", "int"), ("gaf_lv", "int"), ("height", "double"),
    ("weight", "double"),
]
# Archived stay files also say which stay a line describes and when that version was recorded.
DELIVERY_FIELDS = [("stay_id", "required_bigint"), ("recorded_at", "required_time")] + STAY_FIELDS
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# Target columns of a registration file; the id must be present.
REGISTRATION_FIELDS = [
    ("patient_id", "required_bigint"), ("gender", "text"), ("race", "text"), ("date_of_birth", "text"),
    ("resident_status", "text"),
]

def strip_carriage_return(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line (quotes removed, doubled quotes undone), as array<string>."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def with_suffix(lines: DataFrame, suffix: str) -> DataFrame:
    """Lines of files whose name ends with ``suffix`` (case-sensitive, no dot implied)."""
    return lines.where(F.col("file_name").endswith(suffix))


def require_rows(df: DataFrame, message: str) -> None:
    """Fail with ``message`` when ``df`` has no row (one tiny job)."""
    if not df.limit(1).collect():
        raise ValueError(message)


def files_with_suffix(lines: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """One row per file whose name ends with ``suffix``, with its line count. Fails when none matches."""
    files = with_suffix(lines, suffix).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    require_rows(files, f"no intake file name ends with {suffix!r}")
    return files


def headers(lines: DataFrame) -> DataFrame:
    """Each file's header line (line 1 without a trailing carriage return)."""
    return lines.where(F.col("line_no") == 1).select("file_name", strip_carriage_return(F.col("line")).alias("header"))


def header_has_marker(header: Column, marker: str) -> Column:
    """True when a comma-separated column name of the header contains ``marker``."""
    return F.exists(F.split(header, ","), lambda name: name.contains(marker))


def files_like_first_with_marker(lines: DataFrame, marker: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Suffix-matched files whose header equals that of the first (by name) file with ``marker``."""
    hdr = headers(with_suffix(lines, suffix))
    first = (hdr.where(header_has_marker(F.col("header"), marker))
             .agg(F.min(F.struct("file_name", "header")).alias("_first")).collect()[0]["_first"])
    if first is None:
        raise ValueError(f"no intake file header has a column name containing {marker!r}")
    return hdr.where(F.col("header") == F.lit(first["header"]))


def marked_files(lines: DataFrame, marker: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Suffix-matched files whose header has a column name containing ``marker``, with parsed column names."""
    hdr = headers(with_suffix(lines, suffix))
    return (hdr.where(header_has_marker(F.col("header"), marker))
            .select("file_name", csv_fields(F.col("header")).alias("columns")))


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines after the header of the given files, with the header's columns and the parsed fields."""
    body = lines.where(F.col("line_no") > 1).withColumn("_text", strip_carriage_return(F.col("line")))
    joined = body.join(files, "file_name", "inner")
    return joined.withColumn("fields", F.when(F.col("_text") != "", csv_fields(F.col("_text"))))


def parse_cells(lines: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """One row per cell of every well-formed data line of the suffix-matched files."""
    files = headers(with_suffix(lines, suffix)).select("file_name", csv_fields(F.col("header")).alias("columns"))
    body = data_lines(with_suffix(lines, suffix), files)
    good = body.where(F.col("fields").isNotNull() & (F.size("fields") == F.size("columns")))
    cells = good.select("file_name", "line_no", "columns", F.posexplode("fields").alias("_pos", "_value"))
    return cells.select("file_name", F.col("line_no").cast("int").alias("line_no"),
                        F.try_element_at(F.col("columns"), F.col("_pos") + 1).alias("column_name"),
                        F.when(F.col("_value") != "", F.col("_value")).alias("value"))


def _position_column(name: str) -> str:
    return f"_pos_{name}"


def _field(name: str) -> Column:
    """The named field of the line, matched by header name; null when absent or empty.

    The header position of each target column is computed once per file (on the
    header side of the join), so each line only indexes its field array.
    """
    pos = F.col(_position_column(name))
    value = F.when(pos > 0, F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
    return F.when(value != "", value)


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, invalid flag) for one field text (null text is valid and null)."""
    if kind in ("int", "bigint", "required_bigint"):
        target = "int" if kind == "int" else "bigint"
        value = C.parse_integer_text(text, target)
        bad = text.isNotNull() & value.isNull()
        if kind == "required_bigint":
            bad = text.isNull() | bad
        return value, bad
    if kind == "double":
        value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        return value, text.isNotNull() & value.isNull()
    if kind == "required_time":
        value = F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
        return value, value.isNull()
    if kind == "date":
        return text, text.isNotNull() & C.parse_dmy_date(text).isNull()
    return text, F.lit(False)


def typed_lines(lines: DataFrame, marker: str, fields: list[tuple[str, str]],
                suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Every data line of the marked files, typed, with ``reason`` null when accepted.

    ``reason`` is the first of 'blank' (empty line), 'field_count' (the field
    count differs from the header's) and 'bad_value' (a field fails its type or
    date rule).
    """
    files = marked_files(lines, marker, suffix)
    files = files.withColumns({_position_column(name): F.array_position(F.col("columns"), F.lit(name)).cast("int")
                               for name, _ in fields})
    body = data_lines(with_suffix(lines, suffix), files)
    # Three projections, each computed once per line: field texts, typed values
    # with their validity, then the verdict. Keeping them apart stops the text
    # expressions from being repeated inside every rule that reads them.
    texts = body.select("file_name", "line_no", "fields", "columns",
                        *[_field(name).alias(f"_t{i}") for i, (name, _) in enumerate(fields)])
    typed_cols, bad_cols = [], []
    for i, (name, kind) in enumerate(fields):
        value, bad = _typed(F.col(f"_t{i}"), kind)
        typed_cols.append(value.alias(f"_v{i}"))
        bad_cols.append(bad)
    any_bad = F.greatest(*[b.cast("int") for b in bad_cols], F.lit(0)) > 0
    typed = texts.select("file_name", "line_no",
                         F.when(F.col("fields").isNull(), F.lit("blank"))
                         .when(F.size("fields") != F.size("columns"), F.lit("field_count"))
                         .when(any_bad, F.lit("bad_value")).alias("reason"),
                         *typed_cols)
    return typed.select("file_name", F.col("line_no").cast("int").alias("line_no"), "reason",
                        *[F.col(f"_v{i}").alias(name) for i, (name, _) in enumerate(fields)])


def stay_lines(lines: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    return typed_lines(lines, STAY_MARKER, STAY_FIELDS, suffix)


def delivered_stay_lines(lines: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    return typed_lines(lines, STAY_MARKER, DELIVERY_FIELDS, suffix)


def registration_lines(lines: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    return typed_lines(lines, REGISTRATION_MARKER, REGISTRATION_FIELDS, suffix)


def accepted(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).drop("reason")


def rejected(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
