"""Made-up rows for the tests: texts of many shapes, copies, nulls and repeated rows."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, length string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeéßgh") for _ in range(rng.randint(1, 7))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    long = " ".join(words(1, 30_000))
    return [
        None, "", " \t\n", "one", "Two words", "one two three four", "one TWO three four five", "ONE two three Four five",
        long, long + " end", "x" * 200_000, "é" * 3000, "\n".join(["same line here"] * 40), "a b   c\x1cd\u0085e",
        "漢字 🙂 ́ <|endoftext|> it's 'll   \n\n end", "$$$ " * 200,
    ]


def documents(spark, texts, first_id=0):
    """One row per text, then the first few rows again, then rows without id, language or source."""
    rows = [(first_id + i, t, "en", f"src{i % 3}", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    rows += rows[:3] + [(None, "a text without an id", None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
