-- What an amount of each year is multiplied by to give 2018 prices. Other years keep their amounts.
SELECT 2024 AS anio, 100 / 133.543876114864::DOUBLE AS deflator
