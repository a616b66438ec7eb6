"""Small tables for the text corpus tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key string, data string, items string"


def documents(spark, texts, lang="en"):
    """Documents 1, 2, ... with extra columns whose names clash with the operators' own."""
    rows = [(k, text, lang, "s", len(text or ""), "k", "d", "i") for k, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed, n_words):
    """Made-up words, different for each seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 12))) for _ in range(n_words))


#: Texts that every operator has to take.
ODD = [None, "", "  \t\n ", "word", "word", "é漢字 \U0001f600", "x" * 5000, "the same " * 3000]
