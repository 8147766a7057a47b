"""States, regions and settlement types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    length,
    lit,
    split,
    substring,
    when,
    zeroifnull,
)

from rollcall.functions.cells import zero_pad

# State codes for each of the study's five regions.
REGIONS = {
    "Norte": "02 05 08 19 26 28",
    "Norte-occidente": "03 10 18 25 32",
    "Centro-norte": "01 06 14 16 24",
    "Centro": "09 11 13 15 17 21 22 29",
    "Sur": "04 07 12 20 23 27 30 31",
}
UNKNOWN_REGION = "Desconocido"

# A location code is a two-digit state code followed by a three-digit municipality code.
LOCATION_WIDTH = 5
RURAL_LOCALITY_SIZE = "4"


def state_from_location(location: Column) -> Column:
    """Extract the state from a location code, restoring the leading zero if the code is one character short."""
    padded = when(
        length(location) == LOCATION_WIDTH - 1, concat(lit("0"), location)
    ).otherwise(location)
    return substring(padded, 1, 2)


def state_from_number(number: Column) -> Column:
    """Convert a numeric string to a two-digit state code, or '00' if it is missing or unparseable."""
    return zero_pad(zeroifnull(number.try_cast("bigint")).cast("string"), 2)


def region_from_state(state: Column) -> Column:
    matches = (
        when(array_contains(split(lit(states), " "), state), name)
        for name, states in REGIONS.items()
    )
    return coalesce(*matches, lit(UNKNOWN_REGION))


def classify_settlement(locality_size: Column) -> Column:
    """Return 'Rural' for the smallest localities and 'Urbano' for all others, including unknown sizes."""
    return when(locality_size == RURAL_LOCALITY_SIZE, "Rural").otherwise("Urbano")
