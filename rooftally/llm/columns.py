"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_of(column: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Return the words of a text, in order."""
    return F.regexp_extract_all(text_of(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text."""
    return F.size(extract_words(text)).cast("long")


def null_safe_key(column: Column | str) -> Column:
    """Encode a value as a non-null string join key, so that nulls match each other."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
