import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 1, with columns whose names clash with those of results."""
    def make(texts, lang="en"):
        rows = [(i, t, lang, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts, 1)]
        return spark.createDataFrame(rows, SCHEMA).withColumns(
            {c: F.lit("extra") for c in ("score", "size", "component_id", "row", "word", "y", "target", "n")})

    return make
