"""Made-up rows shared by the operator tests."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=0):
    """A documents table of the given texts, with ids counted from ``first_id``."""
    rows = [(first_id + i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Texts that break careless code: nothing, blanks, odd blanks, control strings, other scripts, repeats.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b   c ", " \n x\t y\r\n", "é́ ﬁ ΑΣ 漢字かな 🎉🎉", "don't DON'T <|endoftext|> x", "tab\x1cfile  \x85 nbsp\xa0x", "▁ under▁score", "same text here", "same text here", "x" * 3000, "ab " * 5000, "<s> </s> <0x41> <unk>", "école É", "İstanbul ǅ ß"]
