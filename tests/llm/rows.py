"""Small tables for the text operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, row string, label string"
WORDS = "river stone lantern orchard the of and is copper window harbor quiet engine ladder winter paper ship candle bread mirror".split()


def prose(seed: int, n: int) -> str:
    """Random words, the longer ones with a number, so that two texts share few runs of words."""
    pick = random.Random(seed)
    words = (pick.choice(WORDS) for _ in range(n))
    return " ".join(w + str(pick.randrange(999)) if len(w) > 3 else w for w in words)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts with copies, near copies, a shared passage, nulls, repeated rows and a long text."""
    base, passage = prose(1, 120), prose(2, 70)
    near = base.split()
    near[60] = "changed"
    return [
        (1, base),
        (2, base),
        (3, " ".join(near)),
        (4, base.upper()),
        (5, prose(3, 50) + "\n" + passage + "\t" + prose(4, 40)),
        (6, prose(5, 30) + " " + passage),
        (7, None),
        (8, ""),
        (9, " \n "),
        (10, "one"),
        (11, "one"),
        (12, "tick tock " * 60),
        (13, "naïve café – 東京 🙂 <|endoftext|> " + prose(6, 12)),
        (14, prose(7, 40_000)),
        (15, prose(8, 80)),
        (15, prose(8, 80)),
        (16, prose(9, 80)),
        (16, prose(10, 80)),
        (None, prose(11, 60)),
        (None, None),
        (-3, prose(12, 35)),
    ]


def documents(spark, rows=None):
    """The texts as documents; some of the further columns have names that operators use themselves."""
    rows = odd_texts() if rows is None else rows
    source = lambda k: None if k % 7 == 3 else f"s{k % 3}"
    full = [(i, t, "en", source(k), None if t is None else len(t), "b", "r", None) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)
