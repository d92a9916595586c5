"""Jobs over the raw intake folder: list and route files, parse CSV, load typed
stays and registrations with a quarantine of rejected lines, and build the
patient table end to end from the raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.rollup import latest_per_key
from cohortkit.plans.patients import build_patient_table
from cohortkit.plans import sql_snippets as Q
from cohortkit.session import default_output, ensure_checkpoint_dir
from cohortkit.sources import intake, sinks
from cohortkit.sources.intake import DEFAULT_SUFFIX, REGISTRATION_MARKER, STAY_MARKER
from cohortkit.sources.tables import read_delivery_lines, read_intake_lines


def scan_by_extension(spark: SparkSession, data_dir: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Intake files whose name ends with ``suffix``, with their line counts."""
    return intake.files_with_suffix(read_intake_lines(spark, data_dir), suffix)


def scan_by_header(spark: SparkSession, data_dir: str, marker: str = STAY_MARKER,
                   suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Intake files holding the dataset whose header first (by file name) carries ``marker``."""
    return intake.files_like_first_with_marker(read_intake_lines(spark, data_dir), marker, suffix)


def scan_csv(spark: SparkSession, data_dir: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Every cell of every well-formed data line of the suffix-matched intake files."""
    return intake.parse_cells(read_intake_lines(spark, data_dir), suffix)


def _load(spark: SparkSession, typed: DataFrame, output_path: str, name: str) -> DataFrame:
    """Write accepted rows and quarantined lines as two tables; return the accepted rows."""
    ensure_checkpoint_dir(spark)
    typed = typed.checkpoint()
    sinks.write_table(intake.rejected(typed), f"{output_path}/{name}_quarantine")
    return sinks.write_table(intake.accepted(typed), f"{output_path}/{name}")


def intake_stays(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed stay rows from the intake folder; rejected lines go to the stays quarantine table."""
    output_path = output_path or default_output(spark, "intake")
    return _load(spark, intake.stay_lines(read_intake_lines(spark, data_dir)), output_path, "stays")


def intake_registrations(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed registration rows from the intake folder; rejected lines are quarantined."""
    output_path = output_path or default_output(spark, "intake")
    return _load(spark, intake.registration_lines(read_intake_lines(spark, data_dir)), output_path,
                 "registrations")


def intake_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every data line the stay and registration loads reject, with the reason; written as its own table."""
    output_path = output_path or default_output(spark, "intake")
    ensure_checkpoint_dir(spark)
    lines = read_intake_lines(spark, data_dir)
    checked = [typed.select("file_name", "line_no", "reason") for typed in (intake.stay_lines(lines), intake.registration_lines(lines))]
    # Stored before the rejected lines are picked: Spark would put that filter below the parsing, which each rule would then repeat.
    rejected = intake.rejected(checked[0].unionByName(checked[1]).checkpoint())
    return sinks.write_table(rejected, f"{output_path}/quarantine")


def intake_patient_features(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The patient table built end to end from the raw intake folder.

    Loads stays and registrations (writing their quarantines), then applies the
    patient-table rules unchanged and writes the result as a new version.
    """
    output_path = output_path or default_output(spark, "intake")
    stays = intake_stays(spark, data_dir, output_path)
    registrations = intake_registrations(spark, data_dir, output_path)
    return sinks.write_table(build_patient_table(stays, registrations), f"{output_path}/patients")


def archive_current_stays(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The current version of every stay in the archive of all deliveries.

    A stay delivered again is taken whole from its last recorded line (then the greatest file name and line
    number). Lines are read by their own file's header; rejected ones go to a quarantine table.
    """
    output_path = output_path or default_output(spark, "archive")
    delivered = _load(spark, intake.delivered_stay_lines(read_delivery_lines(spark, data_dir)), output_path, "deliveries")
    # Ties on the time are decided by the columns that follow it, the file name and line number first.
    current = latest_per_key(delivered, "stay_id", "recorded_at")
    return current.select("stay_id", "recorded_at", "file_name", "line_no", *[name for name, _ in intake.STAY_FIELDS])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_FIELDS_SQL = ("list_transform(regexp_extract_all(',' || {x}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
               "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
               "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)")


def _fields(x: str) -> str:
    return _FIELDS_SQL.replace("{x}", x)


SCAN_BY_EXTENSION_SQL = "SELECT file_name, count(*) AS n_lines FROM intake_lines WHERE suffix(file_name, 'csv') GROUP BY 1"

SCAN_BY_HEADER_SQL = """
WITH h AS (SELECT file_name, regexp_replace(line, '\\r$', '') AS header FROM intake_lines
           WHERE line_no = 1 AND suffix(file_name, 'csv')),
f AS (SELECT header FROM h WHERE len(list_filter(string_split(header, ','), lambda c: contains(c, 'trt_adt'))) > 0
      ORDER BY file_name LIMIT 1)
SELECT file_name, header FROM h WHERE header = (SELECT header FROM f)
"""

_BODY = f"""
h AS (SELECT file_name, {_fields("regexp_replace(line, '\\r$', '')")} AS columns FROM intake_lines
      WHERE line_no = 1 AND suffix(file_name, 'csv')),
b AS (SELECT l.file_name, l.line_no, h.columns, regexp_replace(l.line, '\\r$', '') AS t
      FROM intake_lines l JOIN h USING (file_name) WHERE l.line_no > 1),
p AS (SELECT *, CASE WHEN t <> '' THEN {_fields("t")} END AS fields FROM b)"""

SCAN_CSV_SQL = f"""
WITH {_BODY},
g AS (SELECT * FROM p WHERE fields IS NOT NULL AND len(fields) = len(columns))
SELECT file_name, CAST(line_no AS INT) AS line_no, columns[i] AS column_name, nullif(fields[i], '') AS value
FROM g, range(1, len(columns) + 1) r(i)
"""


def _typed_sql(marker: str, fields: list[tuple[str, str]]) -> str:
    def field(name: str) -> str:
        return f"nullif(fields[list_position(columns, '{name}')], '')"

    values, bads = [], []
    for name, kind in fields:
        f = field(name)
        if kind in ("int", "bigint", "required_bigint"):
            t = "INTEGER" if kind == "int" else "BIGINT"
            values.append(f"{Q.integer_text(f, t)} AS {name}")
            bad = f"({f} IS NOT NULL AND {Q.integer_text(f, t)} IS NULL)"
            if kind == "required_bigint":
                bad = f"({f} IS NULL OR {bad})"
            bads.append(bad)
        elif kind == "double":
            val = (f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                   f"THEN try_cast({f} AS DOUBLE) END")
            values.append(f"{val} AS {name}")
            bads.append(f"({f} IS NOT NULL AND ({val}) IS NULL)")
        elif kind == "required_time":
            val = f"CASE WHEN regexp_full_match({f}, '{intake.TIME_PATTERN[1:-1]}') THEN try_cast({f} AS TIMESTAMP) END"
            values.append(f"{val} AS {name}")
            bads.append(f"({val}) IS NULL")
        elif kind == "date":
            values.append(f"{f} AS {name}")
            bads.append(f"({f} IS NOT NULL AND {Q.dmy_date(f)} IS NULL)")
        else:
            values.append(f"{f} AS {name}")
    return f"""
WITH {_BODY.replace("WHERE line_no = 1 AND suffix(file_name, 'csv')",
                    "WHERE line_no = 1 AND suffix(file_name, 'csv') AND len(list_filter(string_split(regexp_replace(line, '\\r$', ''), ','), lambda c: contains(c, '" + marker + "'))) > 0")},
r AS (SELECT file_name, CAST(line_no AS INT) AS line_no,
        CASE WHEN fields IS NULL THEN 'blank' WHEN len(fields) <> len(columns) THEN 'field_count'
             WHEN {" OR ".join(bads)} THEN 'bad_value' END AS reason,
        {", ".join(values)}
      FROM p)"""


INTAKE_STAYS_SQL = _typed_sql(STAY_MARKER, intake.STAY_FIELDS) + "\nSELECT * EXCLUDE (reason) FROM r WHERE reason IS NULL"
INTAKE_REGISTRATIONS_SQL = (_typed_sql(REGISTRATION_MARKER, intake.REGISTRATION_FIELDS)
                            + "\nSELECT * EXCLUDE (reason) FROM r WHERE reason IS NULL")
ARCHIVE_CURRENT_STAYS_SQL = (_typed_sql(STAY_MARKER, intake.DELIVERY_FIELDS).replace("intake_lines", "delivery_lines") + """
SELECT stay_id, recorded_at, file_name, line_no, * EXCLUDE (reason, stay_id, recorded_at, file_name, line_no)
FROM r WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY recorded_at DESC, file_name DESC, line_no DESC) = 1""")
INTAKE_QUARANTINE_SQL = ("SELECT * FROM (" + _typed_sql(STAY_MARKER, intake.STAY_FIELDS)
                         + " SELECT file_name, line_no, reason FROM r WHERE reason IS NOT NULL) UNION ALL SELECT * FROM ("
                         + _typed_sql(REGISTRATION_MARKER, intake.REGISTRATION_FIELDS)
                         + " SELECT file_name, line_no, reason FROM r WHERE reason IS NOT NULL)")


def _intake_patient_features_sql() -> str:
    from cohortkit.plans.patients import PATIENT_FEATURES_SQL
    stays = ("SELECT NULL::BIGINT AS stay_id, NULL::TIMESTAMP AS recorded_at, * EXCLUDE (file_name, line_no) "
             f"FROM ({INTAKE_STAYS_SQL})")
    registrations = f"SELECT * EXCLUDE (file_name, line_no) FROM ({INTAKE_REGISTRATIONS_SQL})"
    return f"WITH stays AS ({stays}), demographics AS ({registrations})\n{PATIENT_FEATURES_SQL}"


INTAKE_PATIENT_FEATURES_SQL = _intake_patient_features_sql()


def patient_features_from_folder(spark: SparkSession, folder: str, output_path: str | None = None,
                                 suffix: str = DEFAULT_SUFFIX, as_of_year: int = 2024) -> DataFrame:
    """The patient table from a real folder of stay and registration CSV files.

    Files are picked by name suffix, routed by header marker, parsed, typed and
    validated exactly as for the intake line table; rejected lines are written
    to a quarantine table next to the output.
    """
    from cohortkit.sources.folder import intake_lines_from_folder

    output_path = output_path or default_output(spark, "folder_intake")
    ensure_checkpoint_dir(spark)
    lines = intake_lines_from_folder(spark, folder, suffix).checkpoint()
    stays = intake.stay_lines(lines, suffix).checkpoint()
    registrations = intake.registration_lines(lines, suffix).checkpoint()
    sinks.write_table(intake.rejected(stays).unionByName(intake.rejected(registrations)), f"{output_path}/quarantine")
    table = build_patient_table(intake.accepted(stays), intake.accepted(registrations), as_of_year)
    return sinks.write_table(table, f"{output_path}/patients")
