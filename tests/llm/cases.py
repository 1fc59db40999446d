"""Small document tables for the tests. All texts, people and numbers in them are made up."""

#: Null and empty texts, blank ones, a long one, repeated rows, ties, and columns named like results.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog. " * 3, "en", 5, 5, "x"),
    (2, "The quick brown fox jumps over the lazy dog. " * 3, "en", 5, 5, "x"),
    (2, "The quick brown fox jumps over the lazy dog. " * 3, "en", 5, 5, "x"),
    (3, None, None, None, None, None),
    (4, "", "en", 1, 1, "y"),
    (5, " \t\n ", "en", 1, 1, "y"),
    (6, "One", "en", 1, 1, "y"),
    (7, "word%d " * 3 % (1, 2, 3) * 9000, "en", 1, 1, "y"),
    (None, "Un texte sans numéro, écrit à Mr. Abc, abc@example.com", None, 1, 1, "y"),
    (8, "ÀÉÎ 你好 🙂 +1 (555) 010-9999", "fr", 1, 1, "y"),
]
ODD_SCHEMA = "doc_id bigint, text string, lang string, component_id int, sequence_id int, word string"


def odd_documents(spark):
    return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def empty_documents(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
