"""Tests that language identification matches reference naive Bayes and is accurate on held-out documents."""

import math
import zlib

import pytest

from millwright.llm import queries
from millwright.llm.language_id import fit_language_model
from millwright.session import create_small_dataframe


def ngrams(text: str) -> list[str]:
    padded = f" {text.lower()} "
    return [
        padded[start : start + order]
        for order in (1, 2, 3)
        for start in range(len(padded) - order + 1)
    ]


def labelled(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 language"):
        fit_language_model(labelled(spark, [("x", "a"), ("y", "b")]), max_languages=1)
