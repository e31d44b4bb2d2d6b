"""Small corpora made up for the tests: copies, near copies, odd and missing texts."""

import random

SCHEMA = "doc_id long, text string, source string, key string, block long, item string"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    base = words(120, 1)
    return [base, base, base.replace(" ", "\n", 3), base + " x", "intro " + base[:300] + words(40, 2), None, "", " \n\t ", "one", "two words",
            "a b c d e " * 30, words(20000, 3), "é ß 漢字 <|endoftext|> it's    ok\r\n\r\n", "ÀÉ " + base.upper(), words(60, 4), words(60, 4)]


def documents(spark, texts=None):
    """Also has columns that share their names with those that operators use inside."""
    texts = odd_texts() if texts is None else texts
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "k", 7, None) for i, t in enumerate(texts)], SCHEMA)
