"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score fingerprint component_id component n_words n_removed repeats failure_bits kept held_out "
    "row rows block shard slot rank total fraction bucket count place start starts terms template "
    "length ids offset sample seed label salt segment width odd.`name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra sé ti vo wü".split()
    words = []
    for position in range(num_words):
        word_id = int(vocab_size ** rng.random())
        word = "".join(
            syllables[word_id // 15**digit % 15]
            for digit in range(1 + len(str(word_id)))
        )
        word = word.capitalize() if position % 9 == 0 else word
        words.append(
            word
            + (".\n" if position % 45 == 44 else ". " if position % 9 == 8 else " ")
        )
    return "".join(words).rstrip()


def make_edge_case_rows(long_text_words: int = 30_000) -> Rows:
    """Return rows with nulls, blanks, unusual characters, long texts, duplicates and extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (
            9005,
            "  ÀB\u00a0Cd İ ΟΔΟΣ\u2003ſ\x1cX \x00 e\u0301 \u0301 😀😀 日本語 ▁mark <s> it's\r\n",
        ),
        (9006, "same " * 40),
        (9007, generate_text(9007, long_text_words)),
        (9008, "x" * 5000),
        (9009, generate_text(9009, 30)),
        (9009, generate_text(9009, 30)),
        (9010, generate_text(9010, 25)),
        (9010, generate_text(9011, 25)),
        (None, generate_text(9009, 30)),
        (None, None),
        (-(2**63), generate_text(9012, 20)),
        (2**63 - 1, generate_text(9012, 20)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, set to either its own name or null."""
    values = {
        name: name if index % 2 else None
        for index, name in enumerate(CONFLICTING_COLUMNS)
    }
    return df.select(
        "*", *(F.lit(v).cast("string").alias(name) for name, v in values.items())
    )
