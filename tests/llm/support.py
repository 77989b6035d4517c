"""Small test inputs for the corpus operators. All texts are synthetic."""

import random

SYLLABLES = "an er in on th re st ou ble tion ing ly ha nd ché ß".split()


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def make_documents(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df, *names):
    """Add a map column and columns whose ``names`` collide with those an operator uses."""
    return df.selectExpr(
        "*", "map(1, 2) AS `odd.name`", *(f"'mine' AS `{name}`" for name in names)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "it's  two   spaces\n\n\nand\tmore \n x\u00a0 \u00a0y \u2003 z\x1c \x85",
    "emoji 😀😀 и кириллица, 漢字かな <|endoftext|> 12345 ...!!",
    "the same row",
    "the same row",
]
