"""Questionnaire answer checks.

Answers are lower-cased and never trimmed; a null answer fails its check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_CHOICES = ("natural gas", "electricity", "fuel oil", "propane")
TRANSPORT_CHOICES = ("car", "bus", "train")
RECYCLING_CHOICES = ("metal", "plastic", "glass", "paper", "none")

# Optional sign, ASCII digits with an optional fraction (or a fraction
# alone) and an optional exponent; nothing else, not even spaces.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def choice_ok(answer: Column, choices) -> Column:
    return F.coalesce(F.lower(answer).isin(*choices), F.lit(False))


def number_ok(answer: Column) -> Column:
    """Decimal or exponent notation with a finite value."""
    value = answer.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.coalesce(answer.rlike(NUMBER_PATTERN) & finite, F.lit(False))


def number_value(answer: Column) -> Column:
    """The answer as a double when it passes ``number_ok``, else null."""
    return F.when(number_ok(answer), answer.try_cast("double"))


def list_ok(answer: Column, choices=RECYCLING_CHOICES) -> Column:
    """Comma list whose distinct items are all allowed; '' and 'a, b' fail."""
    items = F.array_distinct(F.split(F.lower(answer), ",", -1))
    allowed = F.array(*[F.lit(c) for c in choices])
    return F.coalesce(F.forall(items, lambda i: F.array_contains(allowed, i)), F.lit(False))
