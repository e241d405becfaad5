import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, hash string, shingle string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: ordinary ones, copies, nulls, empty and long texts, and
    extra columns named like the operators' working columns."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n)) + "."
    texts = [text(pick.randint(12, 80)) for _ in range(60)]
    texts += [texts[0], texts[0].upper(), texts[1] + " tail", None, "", "  \n\t ", "one", "two words", "##|&& 12 !!",
              text(30_000), "same line here\n" * 40, "Ünïcode ß 你好 words here"]
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", None][i % 2], 1, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[2], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
