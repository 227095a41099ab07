"""Column expressions for segmenting users by gender and age group."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import when

# Inclusive upper bound of each age group except the last, which is open-ended.
AGE_BOUNDS = (18, 35, 50)


def age_group_labels(bounds: Sequence[int] = AGE_BOUNDS) -> list[str]:
    """Return age group labels, youngest first, e.g. ``0-18``, ``18-35``, ``35-50`` and ``50+``."""
    if not bounds or any(low >= high for low, high in pairwise(bounds)):
        raise ValueError(
            f"age bounds must be given in ascending order, not as {bounds}"
        )
    return [f"{low}-{high}" for low, high in pairwise([0, *bounds])] + [
        f"{bounds[-1]}+"
    ]


def age_group(age: Column, bounds: Sequence[int] = AGE_BOUNDS) -> Column:
    """Map an age to its group label, or null if the age is null. Upper bounds are inclusive."""
    *closed_labels, open_label = age_group_labels(bounds)
    group = when(age > bounds[-1], open_label)
    for bound, label in zip(bounds, closed_labels):
        group = group.when(age <= bound, label)
    return group


def gender_code(gender: Column) -> Column:
    """Normalize ``M`` and ``F`` to uppercase, and map any other value to null."""
    return when(gender.isin("M", "m"), "M").when(gender.isin("F", "f"), "F")
