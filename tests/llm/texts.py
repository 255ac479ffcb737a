"""Text data for tests. All of it, including the junk text, is synthetic."""

import random

from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\r\x0b\x0c ",
        "a",
        "one two",
        " padded  text ",
        "12 34 !?",
    ),
    *(
        "a b c a b c a b",
        "x x x x",
        "line\nline\n \n \nline\r\nline",
        "#*$%&|<> a|b \\ \x00 \x1c",
    ),
    *("😀 é é ß İ ǅ", "星 砂の 物語　 です", "no\xa0 \xa0break  \x85 here", "﻿mark"),
    *(
        "it's  they'll\n\n 'tis...  done!? ",
        "<s> </s> <unk> a <|endoftext|>. ▁ ▁▁x <0x41>",
    ),
]


def make_prose(seed, n_words, letters="abcdefghiklmnoprstuw"):
    """Generate sentences of random words, with a small set of high-frequency words mixed in."""
    rng = random.Random(seed)
    vocab_rng = random.Random(letters)
    frequent_words = [
        "".join(vocab_rng.choices(letters, k=vocab_rng.randint(2, 4)))
        for _ in range(30)
    ]

    def sample_word():
        rare_word = "".join(rng.choices(letters, k=rng.randint(4, 9)))
        return rng.choice(frequent_words) if rng.random() < 0.4 else rare_word

    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        sample_word() + rng.choice(separators) for _ in range(n_words)
    ).strip()


def make_edge_case_documents():
    """Return (id, text) rows: unusual and very long texts, a duplicate row, a duplicate id and a null id."""
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 400_000),
        "ab" * 5_000,
        " " * 300,
        make_prose(1, 80),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (0, "the same id on another text"),
        (None, make_prose(2, 70)),
    ]


def add_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal columns, plus one that needs quoting."""
    return df.withColumns({name: F.lit("clash") for name in [*names, "odd.na`me"]})
