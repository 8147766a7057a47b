"""Recodes of person-level survey responses. They reference the person table's columns by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from rollcall.functions.codes import indicator, label
from rollcall.tables import DIFFICULTY_ITEMS

# Age bands for upper-secondary school and higher education, and their combined range.
COHORTS = {"15-17": (15, 17), "18-24": (18, 24)}
YOUTH_AGES = (15, 24)

# Kinship codes, relative to the head of the household.
HEAD = 101
SPOUSE = 201
CHILDREN = (301, 304)

# Response codes and their labels.
YES, NO = 1, 2
MAN, WOMAN = 1, 2
ATTENDANCE_LABELS = {YES: "Asiste", NO: "No asiste"}
SEX_LABELS = {MAN: "Hombre", WOMAN: "Mujer"}
FLAG_LABELS = {1: "Sí", 0: "No"}
UNKNOWN_SEX = "Desconocido"

# Activities that count as time away from study.
NON_STUDY_ACTIVITIES = (1, 3)

# Educational attainment scores, and the level and grade that each requires. Anything else scores 0.
PRIMARY = 1
LOWER_SECONDARY = 2
UPPER_SECONDARY = 3
DEGREE = 4
POSTGRADUATE = 5
SCHOOLING_STEPS = {
    PRIMARY: "nivelaprob = 2 AND gradoaprob = 6",
    LOWER_SECONDARY: "nivelaprob = 3 AND gradoaprob = 3",
    UPPER_SECONDARY: "nivelaprob = 4 AND gradoaprob = 3",
    DEGREE: "nivelaprob IN (5, 6, 7) AND gradoaprob >= 4",
    POSTGRADUATE: "nivelaprob IN (8, 9)",
}

# Responses that indicate a disability: a code range in 2018, and two severity levels on any item in 2024.
DISABILITY_CODES = (1, 7)
SEVERE_DIFFICULTIES = ["3", "4"]


def age_band(bands: dict[str, tuple[int, int]]) -> Column:
    """Return the name of the person's age band (bounds inclusive), or null if none matches."""
    age = col("edad")
    return coalesce(
        *(when(age.between(*age_range), name) for name, age_range in bands.items())
    )


def cohort() -> Column:
    return age_band(COHORTS)


def is_young(age_range: tuple[int, int] = YOUTH_AGES) -> Column:
    return col("edad").between(*age_range)


def is_child_of_head() -> Column:
    return col("parentesco").between(*CHILDREN)


def attends_school() -> Column:
    return col("asis_esc") == YES


def sex_label(other: str | None = UNKNOWN_SEX) -> Column:
    return label(col("sexo"), SEX_LABELS, other)


def weekly_minutes(activities: Sequence[int] = NON_STUDY_ACTIVITIES) -> Column:
    """Sum the minutes per week spent on the given activities, treating missing responses as zero."""
    return expr(
        " + ".join(
            f"60L * coalesce(hor_{n}, 0) + coalesce(min_{n}, 0)" for n in activities
        )
    )


def disability_flag() -> Column:
    """Harmonize the two questionnaires into one 0/1 disability flag. Each wave uses only its own questions."""
    wave = col("anio")
    has_disability_2018 = (wave == 2018) & col("disc1").between(*DISABILITY_CODES)
    has_disability_2024 = (wave == 2024) & arrays_overlap(
        array(*DIFFICULTY_ITEMS), lit(SEVERE_DIFFICULTIES)
    )
    return indicator(has_disability_2018 | has_disability_2024)


def completed_schooling() -> Column:
    """Score educational attainment from 0 to 5. An incomplete level scores 0, not the last completed level."""
    return coalesce(
        *(when(expr(rule), score) for score, rule in SCHOOLING_STEPS.items()), lit(0)
    )


def parental_schooling() -> Column:
    """Return the higher of the head's and the spouse's schooling, or 0 if the household has neither."""
    return zeroifnull(greatest("escolaridad_jefe", "escolaridad_conyuge"))
