import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, empty and very long texts, repeated rows, ties and clashing columns."""
    long = " ".join(f"w{i % 997}x{i % 31}" for i in range(30_000))
    rows = [
        (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa", "a", 1),
        (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa", "a", 1),
        (2, None, None, 2),
        (3, "", "a", 3),
        (4, " \n\t ", "b", 4),
        (5, long, "b", 5),
        (6, long + " end", None, 6),
        (None, "no number but words", "c", None),
        (7, "One.", "c", 7),
        (8, "İK ñandú 漢字 𝒳 é \x00 tail", "c", 8),
    ]
    wide = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    clash = {name: wide["n_chars"] for name in ("size", "taken", "score", "row", "fingerprint", "root", "n_replaced", "key", "label")}
    return wide.withColumns(clash)
