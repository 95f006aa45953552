"""Text helpers that handle all Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. The lookbehind ensures linear time on long runs of inner whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|\s(?<!\s\s)\s*+\z", "")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"(?U)\s+", " ")


def has_content(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern`` in the text as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )
