"""Small document tables with odd rows. All texts are made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, id long, row string"
LINE = "one two three four five six seven eight nine ten eleven twelve"


def documents(spark, texts):
    """A table with columns whose names the operators also use; ids start at 1."""
    return spark.createDataFrame([(i, t, None, None, None, "x", 7, "y") for i, t in enumerate(texts, 1)], SCHEMA)


ODD = [None, "", " \n\t ", "!?", "word", "Σίσυφος ñandú 漢字 👩‍🚀", LINE, LINE, "long " * 30_000, "\n".join([LINE] * 50)]
