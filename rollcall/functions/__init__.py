"""Column expressions: cell cleaning, recodes, census universes and weighted aggregates."""
