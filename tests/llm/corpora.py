"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id text_hash line lines number site block rest row piece score kept reason n_words removed "
    "passages component digest parts shard label example is_cut offset"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "It's ΟΔΟΣ, İstanbul's café and café; 12.5% — 日本語 🙂 x y\x00z\x1c!",
    "<|startoftext|>a<|endoftext|><|ENDOFTEXT|> <|endoftext|>",
    "a" * 1000,
    "line\nline\n\n \n \nline\r\nline",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioé"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = generate_text(
            rng.getrandbits(40), n_inserted
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs or texts, whose index is their id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*pair, "site") for pair in pairs], DOCUMENTS_SCHEMA
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict or need quoting, filled with the sentinel value `mine`."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"])
    )


def assert_conflicting_columns_preserved(rows: list, *output_columns: str) -> None:
    """Assert that of the columns from `add_conflicting_columns`, only `output_columns` changed."""
    for name in {*CONFLICTING_COLUMN_NAMES, "a.b c"} - set(output_columns):
        assert {row[name] for row in rows} == {"mine"}, name
    for name in output_columns:
        assert "mine" not in [row[name] for row in rows]
