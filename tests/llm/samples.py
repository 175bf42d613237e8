"""Made-up rows for the tests of the text operators."""

import random

WORDS = ["stone", "river", "Über", "cloud", "maple", "ñandú", "amber", "violet", "copper", "lantern", "7", "harbour",
         "window", "meadow", "thunder", "pepper", "saddle", "orbit", "cactus", "velvet", "ribbon", "walnut", "ember", "quartz"]
DOCS = "doc_id long, text string, source string, _key string, n string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents(spark, texts, site="a"):
    """Rows with ids from 0, and columns that operators might also use for themselves."""
    return spark.createDataFrame([(i, t, site, "x", "y") for i, t in enumerate(texts)], DOCS)


ODD_TEXTS = [None, "", "   ", "\n\n", "one", "é😀\x00 \t▁", "a " * 30_000, prose(1, 80), prose(1, 80), "<|im_end|> $1 \\ |"]
