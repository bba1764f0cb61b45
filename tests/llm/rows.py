"""Small made-up documents for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, key string"


def sentence(seed: int, words: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice("abcdefghij") for _ in range(chance.randint(2, 8))) for _ in range(words)]


def odd_documents(spark):
    """Copies, near copies, shared passages, NULLs, blanks, repeated rows and columns with clashing names."""
    long_text = " ".join(sentence(1, 400))
    edited = long_text.split(" ")
    edited[200] = "changed"
    passage = " ".join(sentence(2, 120))
    texts = [
        (1, long_text, "en", "a"), (2, long_text.replace(" ", "\n", 3), "en", "a"), (3, " ".join(edited), "en", "b"),
        (4, " ".join(sentence(3, 60)) + " " + passage, "en", None), (5, passage + " " + " ".join(sentence(4, 80)), None, "b"),
        (6, "", "en", "a"), (7, None, "fr", "a"), (8, " \t\n\x0b\f\r", "fr", "b"), (9, "One two", "fr", "b"), (10, "one TWO", "fr", "b"),
        (11, "x" * 1000, "en", "c"), (12, "naïve ½ \U0001f389 café don't we'll " * 30, "en", "c"), (13, "a b c\n" * 200, "en", "c"),
        (9, "One two", "fr", "b"), (None, "no key here " + " ".join(sentence(5, 30)), "en", "a"),
    ]
    rows = [(i, t, lang, source, len(t or ""), "toxic", "other") for i, t, lang, source in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> list[tuple]:
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
