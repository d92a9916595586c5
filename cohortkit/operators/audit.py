"""Data-quality audits: missing values, values that fail their rule, repeated keys.

Each audit is one aggregation pass over the table (all columns at once, combined
map-side), whose single summary row is then turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text made only of white space (ASCII and Unicode space characters).
BLANK_PATTERN = ("^[ \\t\\n\\x{0B}\\f\\r\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
                 "\\x{202F}\\x{205F}\\x{3000}]*$")


def summary_to_rows(summary: DataFrame, labels: list[dict], measures: list[str]) -> DataFrame:
    """Turn a one-row summary into one row per label.

    ``labels`` holds, per output row, its label columns (``{"column_name": ...}``)
    and under ``"_fields"`` the summary column feeding each measure.
    """
    label_names = [k for k in labels[0] if k != "_fields"]
    structs = []
    for item in labels:
        parts = [F.lit(item[k]).alias(k) for k in label_names]
        parts += [F.col(item["_fields"][m]).alias(m) for m in measures]
        structs.append(F.struct(*parts))
    return summary.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, and blank text (empty or only white space; 0 for non-text)."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_n_rows")]
    labels = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count(F.when(c.rlike(BLANK_PATTERN), 1)).alias(f"_blank{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_blank{i}"))
        labels.append({"table_name": table_name, "column_name": field.name,
                       "_fields": {"n_rows": "_n_rows", "n_nn": f"_nn{i}", "n_blank": f"_blank{i}"}})
    rows = summary_to_rows(df.agg(*aggs), labels, ["n_rows", "n_nn", "n_blank"])
    return rows.select("table_name", "column_name", "n_rows",
                       (F.col("n_rows") - F.col("n_nn")).alias("n_null"), "n_blank")


def invalid_values(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """Per checked column: non-null values and those failing the rule.

    ``rules`` maps a column name to a boolean expression that is true for an
    invalid non-null value. Nulls are never invalid.
    """
    aggs: list[Column] = []
    labels = []
    for i, (name, invalid) in enumerate(rules.items()):
        c = F.col(name)
        aggs.append(F.count(c).alias(f"_nn{i}"))
        aggs.append(F.count(F.when(c.isNotNull() & invalid, 1)).alias(f"_bad{i}"))
        labels.append({"table_name": table_name, "column_name": name,
                       "_fields": {"n_non_null": f"_nn{i}", "n_invalid": f"_bad{i}"}})
    return summary_to_rows(df.agg(*aggs), labels, ["n_non_null", "n_invalid"])


def duplicate_profile(df: DataFrame, key: str | list[str], table_name: str) -> DataFrame:
    """Rows, distinct rows, keys, keys on several rows, keys on several distinct rows.

    Distinct rows are counted first (hash aggregation over every column, combined
    map-side), so a key that holds many rows is spread by its full row content
    before the second, per-key aggregation.
    """
    keys = [key] if isinstance(key, str) else list(key)
    distinct_counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("n_keys_repeated"),
        F.count(F.when(F.col("_distinct") >= 2, 1)).alias("n_keys_conflicting"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def value_map(df: DataFrame, raw: str, mapper: Callable[[Column], Column], mapped_name: str) -> DataFrame:
    """Each distinct raw value (null included), what ``mapper`` makes of it, and how many rows hold it.

    The rows are counted per raw value first, so the mapping runs once per
    distinct value rather than once per row.
    """
    return (df.groupBy(F.col(raw).alias("raw")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select("raw", mapper(F.col("raw")).alias(mapped_name), "n_rows"))
