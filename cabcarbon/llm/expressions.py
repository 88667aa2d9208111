"""Column expressions on texts, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, and then ``body`` of it.

    An alias is not enough: the optimizer may inline it into a lambda, where it would be evaluated
    again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """The number of words of a text."""
    return F.size(words(text)).cast("long")


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """``combine`` of each run of ``width`` adjacent elements of a bound array."""
    firsts = F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
    return F.transform(
        firsts,
        lambda first, at: combine(
            first, *(items[at + step] for step in range(1, width))
        ),
    )


def shingles(tokens: Column, width: int) -> Column:
    """Each run of ``width`` adjacent tokens of a bound array, joined by spaces."""
    return map_sliding_windows(tokens, width, lambda *run: F.concat_ws(" ", *run))
