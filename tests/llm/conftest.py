import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, (ROOT, os.environ.get("PYTHONPATH"))))  # for Spark's Python workers

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"


@pytest.fixture(scope="session")
def documents(spark):
    """A document table from texts, or from (doc_id, text, lang, source) rows; one column's name clashes with results."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or ""), "clash") for r in rows], SCHEMA).repartition(3)

    return build
