import pytest

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, line string, label int, row string, "
    "row_id string, removed_lines string, cut int, text_key string, owner int, kept string"
)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]) rows. Its last columns
    share their names with columns that the operators use inside."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "site", len(r[1] or ""), "x", 7, "y", "keep me", "keep me", 1, "keep me", 2, "z") for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return build


@pytest.fixture(scope="session")
def odd_rows(documents):
    """Null and repeated ids and texts, an empty, a blank and a very long text."""
    long = " ".join(f"word{i}" for i in range(60_000))
    return documents([(1, None), (None, "some text"), (None, None), (2, ""), (3, " \n\t"), (4, "a b"), (4, "a b"), (4, "other"), (5, long)])
