"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.rows import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": ["ka", "ta", "na", "ri", "mo", "shi", "ku"],
    "bb": ["ung", "sch", "ei", "ber", "lich", "ü", "tz"],
    "cc": ["ção", "os", "de", "que", "ño", "li", "va"],
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key found words lines places owner record shard slot size count node kept n_words "
    "text_key text_hash document grade host cohort prompt component_id a.b"
).split()


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    syllable_counts = rng.choices(range(1, 6), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=count)) for count in syllable_counts
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to `text`."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, special characters, and duplicate rows and ids."""
    shared_text = generate_text("shared", 40)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-2, "İstanbul ΟΔΟΣ é 漢字 \U0001f600 \x00\x01 <|endoftext|>\r\n\n123"),
        (900, shared_text),
        (900, shared_text),
        (901, generate_text("one of two", 30)),
        (901, generate_text("the other", 30)),
        (902, "\n".join(generate_text(("long", line), 100) for line in range(300))),
        (903, "z" * 70_000),
        (2**63 - 2, "12 34 ?!"),
        (None, f"{shared_text}\n{generate_text('unnamed', 25)}"),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame of `rows` with extra columns that collide with operator-internal names."""
    extra_cols = (
        create_map(lit("k"), lit(name)).alias(name) for name in CONFLICTING_COLUMNS
    )
    return table(spark, schema, rows).select("*", *extra_cols)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
