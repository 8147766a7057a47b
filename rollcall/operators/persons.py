"""Harmonize person responses across waves and select the age cohorts under study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from rollcall.functions import person
from rollcall.functions.codes import label
from rollcall.tables import PERSON_KEY


def harmonize_persons(persons: DataFrame) -> DataFrame:
    """Return one row per person, with responses coded consistently across waves.

    `tiene_beca` remains a numeric code (1 yes, 2 no), with 0 for those who weren't asked.
    """
    return persons.select(
        *PERSON_KEY,
        *("parentesco", "sexo", "edad", "etnia", "edo_conyug"),
        label(col("asis_esc"), person.ATTENDANCE_LABELS).alias("asistencia_escolar"),
        *("tipoesc", "otorg_b"),
        zeroifnull("tiene_b").alias("tiene_beca"),
        person.weekly_minutes().alias("tiempo_total_minutos"),
        person.disability_flag().alias("tiene_discapacidad"),
        person.completed_schooling().alias("escolaridad_num"),
    )


def filter_youth_cohorts(persons: DataFrame) -> DataFrame:
    """Filter survey or census persons to the youth age cohorts and add their `cohort`."""
    return persons.filter(person.is_young()).withColumn("cohort", person.cohort())
