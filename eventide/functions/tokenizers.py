"""Tokenizers that the caller supplies, called by name in SQL."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package

TERM = regex.compile(r"[\p{L}\p{Nd}]+")


def letters_and_digits(text: str) -> list[str]:
    """The longest runs of Unicode letters and decimal digits, in lower case."""
    return [term.lower() for term in TERM.findall(text)]


def register_tokenizer(spark: SparkSession, name: str, tokenizer: Callable[[str], list[str]]) -> None:
    """Make ``name(text)`` known to this session's SQL: an array of terms, null for a null text.

    Texts reach Python in whole Arrow batches.
    """
    ship_package(spark)

    def tokenize(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else tokenizer(text))

    spark.udf.register(name, F.pandas_udf(tokenize, "array<string>"))
