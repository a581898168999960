from pathlib import Path

import pytest

import fundlens

DOCUMENTS = "doc_id bigint, text string, lang string, source string, component_id string, size string"


@pytest.fixture(scope="session", autouse=True)
def package_on_workers(spark):
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(fundlens.__file__).parents[1]))


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]); two columns carry names that operators use."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", "x", "y") for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return build
