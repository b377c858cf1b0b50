"""Column expressions for text tokenization and sliding windows."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding recomputation per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def window_starts(items: Column, window_size: int) -> Column:
    """Return the 0-based start index of each full sliding window over an array."""
    last_start = F.size(items) - window_size
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def window_at(items: Column, start: Column, window_size: int) -> list[Column]:
    """Return one window's items. Inside a lambda, ``slice`` would copy the full array each time."""
    return [items[start + offset] for offset in range(window_size)]
