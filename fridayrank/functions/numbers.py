"""Numeric expressions that use null as the only missing value and tolerate division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, try_divide, when

SCORE_DECIMALS = 12


def is_finite(value: Column) -> Column:
    """Return false for null, NaN or infinity, else true. Supports Parquet predicate pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def split_gain_loss(change: Column) -> tuple[Column, Column]:
    """Split a change into its gain and absolute loss. Both are null if the change is null."""
    gain = when(change <= 0, 0.0).otherwise(change)
    loss = when(change >= 0, 0.0).otherwise(-change)
    return gain, loss


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI from the average gain and loss. Return null if both are zero."""
    return when(avg_loss > 0, 100 - 100 / (1 + safe_ratio(avg_gain, avg_loss))).when(
        avg_gain > 0, 100.0
    )


def score_sign(score: Column) -> Column:
    """Return the sign of the score: -1, 0 or 1."""
    return signum(score)


def round_score(score: Column) -> Column:
    """Round away floating-point noise, so that a true zero never counts as a positive score."""
    return F.round(score, SCORE_DECIMALS)


def cast_output(name: str, dtype: str) -> Column:
    """Cast a column to its output type, preserving its name."""
    return col(name).cast(dtype).alias(name)
