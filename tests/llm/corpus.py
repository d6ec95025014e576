"""Small synthetic corpora for the tests."""

import random
import re
import string
from datetime import datetime

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï ÇÖDÉ 漢字かな 😀😀 é ΣΑΣ İ ǅ",
    "no break space \x00nul \x1cseparator \x85next",
    "x" * 5000,
    "x" * 4999 + "y",
    "again " * 3000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=False, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {})
    )


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Sample words from a Zipf-like distribution, where a few are common and most are rare."""
    return [
        f"{'wW'[word_id % 7 == 0]}{word_id}"
        for word_id in (int(vocabulary ** rng.random()) for _ in range(n_words))
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def generate_overlapping_docs(
    seed: int, n_docs: int = 150, vocabulary: int = 5000
) -> list[tuple[int, str | None]]:
    """Generate documents with random ids, including exact and near duplicates, shared passages and each edge-case text twice."""
    rng, word_lists = random.Random(seed), []
    for _ in range(n_docs):
        kind = rng.randrange(5)
        source = rng.choice(word_lists) if word_lists else []
        start = rng.randrange(len(source) + 1)
        overlapping_words = (
            random_words(rng, rng.randrange(30), vocabulary)
            + source[start : start + rng.randrange(40)]
            + random_words(rng, 5)
        )
        new_words = random_words(
            rng, rng.choice([2, 4, 12, 13, 14, 60, 200, 1500]), vocabulary
        )
        word_lists.append(
            [
                source,
                apply_random_edits(rng, source, rng.randint(1, 5)),
                overlapping_words,
                new_words,
                new_words,
            ][kind]
        )
    texts = [
        "".join(word + rng.choice(["\n", "  ", *" " * 8]) for word in words)
        for words in word_lists
    ] + 2 * EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))


def make_docs_with_conflicting_columns(spark, rows):
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    names = [
        "block",
        "key",
        "others",
        "rest",
        "row",
        "bucket",
        "label",
        "text_hash",
        "score",
        "predicted",
        "a.b`c",
    ]
    names += [
        "n_words",
        "n_removed",
        "n_tokens",
        "ids",
        "component_id",
        "_table_doc_id",
    ]
    extended_rows = [(*row, datetime(2024, 5, 6), None, *names) for row in rows]
    extra_schema = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in ["lang", *names]
    )
    return spark.createDataFrame(
        extended_rows, f"{DOCS_SCHEMA}, seen timestamp, {extra_schema}"
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
