"""Synthetic test data: texts generated from random syllables, and edge-case corpus rows."""

import random
import re

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = ["ta", "ri", "mo", "ne", "ku", "sa", "lé", "vo", "pi", "dor", "an", "es"]
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = [
    *(
        "document",
        "text_hash",
        "key",
        "unit",
        "queue",
        "size",
        "count",
        "lane",
        "position",
        "kept",
    ),
    *(
        "fingerprint",
        "measured",
        "n_words",
        "failure_bits",
        "tokens",
        "label",
        "score",
        "shard",
    ),
    *("ids", "tree", "range_no", "item_id", "a.b"),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\r", "a"),
    (None, generate_text("no id"), "b"),
    (None, None, None),
    (4, generate_text("repeated"), "b"),
    (4, generate_text("repeated"), "b"),
    (5, generate_text("one id"), "a"),
    (5, generate_text("two texts"), None),
    (-(2**63), "ÀB c \x00 語 😀 é <|endoftext|> it's\r\n\n x", "é"),
    (2**63 - 1, generate_text("long", 40_000), "b"),
    (6, "x" * 5_000, "a"),
]


def documents(spark, rows):
    """Create a documents DataFrame from ``doc_id, text`` or ``doc_id, text, source`` rows."""
    return table(spark, DOCUMENTS_SCHEMA, list(rows))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('extra', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
