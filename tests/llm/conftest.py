import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))  # for Spark's workers

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept int, size string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text[, source[, lang]]) rows, with extra columns whose names clash."""

    def make(rows, parts=3):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "s", None, "x", 5, None) for r in rows]
        return spark.createDataFrame(full, DOCS).repartition(parts)

    return make
