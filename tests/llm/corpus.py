"""Builders for small test corpora. All texts in this directory are synthetic."""

from random import Random

from tempolake.sources.literal import literal_frame

SYLLABLES = "ka lo mi ren su tev or an qui bel dra é ñu".split()


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_prose(rng: Random, num_sentences: int, longest: int = 14) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(1, longest))).capitalize() + "."
        for _ in range(num_sentences)
    )


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy with random words deleted or replaced by one or two new words."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(max(len(edited), 1))
        edited[pos : pos + 1] = words(rng, rng.choice((0, 1, 1, 2)))
    return edited


def documents(spark, rows, *extra_columns: str):
    """Build a multi-partition DataFrame of (doc_id, text) with optional placeholder columns."""
    df = literal_frame(spark, rows, "doc_id BIGINT, text STRING")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))
