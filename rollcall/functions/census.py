"""Predicates that define the universe of each census measure. A null result excludes the person."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Monthly labor incomes above this are sentinel codes for "unknown".
MAX_VALID_INCOME = 888887

# Monthly labor incomes above this are excluded from state means as outliers.
INCOME_OUTLIER_THRESHOLD = 200000


def is_covered() -> Column:
    """Whether the person's municipality has sufficient sample coverage."""
    return expr("cobertura IN (1, 2)")


def attends_school() -> Column:
    return expr("asisten = 1")


def is_working_age() -> Column:
    return expr("edad BETWEEN 25 AND 65")


def has_income() -> Column:
    return expr(f"ingtrmen BETWEEN 1 AND {MAX_VALID_INCOME}")


def has_non_outlier_income() -> Column:
    """Whether the person reported an income, including zero, that is not an outlier."""
    return expr(f"ingtrmen BETWEEN 0 AND {INCOME_OUTLIER_THRESHOLD}")


def is_young_earner() -> Column:
    """Whether the person is a young adult who is out of school and has labor income."""
    return expr("edad BETWEEN 18 AND 25 AND asisten = 3") & has_income()


def is_graduate_earner() -> Column:
    """Whether the person is a working-age earner with at least four years of a degree."""
    return (
        is_working_age()
        & has_income()
        & expr("nivacad = 11 AND escolari >= 4 OR nivacad BETWEEN 12 AND 14")
    )


def has_known_schooling() -> Column:
    return expr("nivacad != 99 AND escolari != 99")


def is_adult_with_known_level() -> Column:
    """Whether the person is 25 or older and has a known education level. Age 999 means unknown."""
    return expr("edad BETWEEN 25 AND 998 AND nivacad != 99")


def has_basic_schooling() -> Column:
    """Whether schooling is at most primary, or completed lower secondary. Incomplete lower secondary is excluded."""
    return expr("nivacad < 3 OR nivacad = 3 AND escolari >= 3")


def has_upper_secondary() -> Column:
    return expr("nivacad IN (4, 5) AND escolari >= 3 OR nivacad = 8 OR nivacad >= 10")


def has_degree() -> Column:
    return expr("nivacad >= 11")


def in_labor_force() -> Column:
    return is_working_age() & expr(
        "conact = 10 OR conact BETWEEN 13 AND 20 OR conact = 30"
    )


def seeks_work() -> Column:
    return expr("conact = 30")


def is_employed() -> Column:
    """Whether the person is employed with a known employment type, regardless of age."""
    return expr("conact BETWEEN 10 AND 20 AND sittra NOT IN (9, 99)")


def is_self_employed() -> Column:
    return expr("sittra = 5")
