"""Synthetic pseudo-word text and edge-case documents for the tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "  Two  spaces,\ttab.\r\nIt's 3.14; they'll say.\n\n end ",
    "naïve İstanbul ΟΔΟΣ é ﬁ ① Ａ 한국어 한 漢字 😀 a b   c​",
    "▁marked ▁▁ text▁ \x00 \x7f � <s> </s> <unk> <|endoftext|>, <|startoftext|>",
    "a" * 3_000,
]


def words(
    seed,
    count,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ne", "dri", "pa"),
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count, **options):
    return " ".join(words(seed, count, **options))


def replace_words(text, positions, prefix="changed"):
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"{prefix}{position}"
    return " ".join(tokens)


def make_edge_case_documents():
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000)]))
    return [*rows, (50, "same row"), (50, "same row"), (50, "same id"), (None, "no id")]


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)
