"""Small tables made up for the tests: odd rows and columns whose names clash with results."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, hash int, Copies string"


def documents(spark, rows):
    """A documents table of (doc_id, text, source) rows with extra columns named like results."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 1, "y") for i, t, s in rows], DOCS)


def odd_documents(spark):
    """NULLs in every column, empty and very long texts, ties and repeated rows."""
    return documents(
        spark,
        [
            (1, "The same text\nwith two lines", "a"),
            (2, "the SAME text\nwith two lines", "b"),
            (3, None, "a"),
            (4, "", None),
            (5, " \n\t ", None),
            (None, "no id but a text of its own", "c"),
            (None, None, None),
            (7, "word " * 300_000, "a"),
            (8, "É ünï 漢字 \U0001f600 text", "b"),
            (8, "É ünï 漢字 \U0001f600 text", "b"),
            (9, "x" * 2_500_000, "b"),
        ],
    )
