import pytest


@pytest.fixture()
def make_docs(spark):
    """Builds a documents table from texts; ids count from 0 unless given as (id, text)."""

    def make(texts, extra=False):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        if extra:  # columns named like those the operators use inside
            for name in ("n", "id", "token", "ids", "length", "word", "spans", "blob", "score", "bucket", "part"):
                docs = docs.selectExpr("*", f"'x' as {name}")
        return docs.selectExpr("*", "'en' as lang", "'web' as source", "length(text) as n_chars")

    return make
