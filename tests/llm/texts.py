"""Helpers for building small synthetic test corpora."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "word",
    "...",
    "naïve 🙂 ÉCOLE\u00a0école\u2003日本語\x00end",
    "echo " * 30_000,
)


def prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoprstu"
) -> list[str]:
    """Generate random words long enough to make accidental duplicates unlikely."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(4, 7))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            ["alpha", "beta"], k=rng.randint(0, 1)
        )
    return words


def with_conflicting_columns(df, *column_names: str):
    """Add columns whose names collide with those an operator uses internally."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in (*column_names, "document", "content", "a.b")
        ),
    )
