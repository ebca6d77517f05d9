"""Coding of yes/no answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantsift.constants import NO_TEXTS, YES_TEXTS


def encode_answer(c: Column) -> Column:
    """1 for exactly 'Yes' or '1', 0 for exactly 'No' or '0', else null.

    Case and white space matter; any other text marks an invalid answer.
    """
    return F.when(c.isin(YES_TEXTS), F.lit(1)).when(c.isin(NO_TEXTS), F.lit(0))
