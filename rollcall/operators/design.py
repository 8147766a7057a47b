"""Design matrices shared by multiple models.

A term is `Intercept`, the name of a numeric column, or a dummy named `column=level`. Terms are kept as
plain columns, so the same DataFrame can be used to fit and score models with different terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    lit,
    sort_array,
    when,
)

from rollcall.frames import create_local_dataframe

INTERCEPT = "Intercept"


@dataclass(frozen=True)
class Sample:
    """A row group identified by `labels`, and its model. `trained_on` optionally overrides the training samples."""

    labels: tuple
    terms: tuple[str, ...]
    trained_on: tuple[tuple, ...] | None = None


@dataclass(frozen=True)
class Design:
    """Complete-case rows, grouped into `samples` by the `by` columns."""

    rows: DataFrame
    by: list[str]
    samples: list[Sample]
    outcome: str = "asis_esc_bin"
    weight: str = "factor"

    @property
    def terms(self) -> list[str]:
        """The distinct terms across all samples."""
        return list(
            dict.fromkeys(term for sample in self.samples for term in sample.terms)
        )

    def term_positions(self) -> list[list[int]]:
        """Return the indices of each sample's terms within `terms`."""
        terms = self.terms
        return [[terms.index(term) for term in sample.terms] for sample in self.samples]

    def sample_number(self) -> Column:
        return label_index(self.by, [sample.labels for sample in self.samples])

    def matrix(self, *extra_cols: str) -> DataFrame:
        """Select the sample index, outcome, weight and all `terms`, followed by `extra_cols`."""
        term_exprs = [f"{term_sql(term)} AS x{i}" for i, term in enumerate(self.terms)]
        indexed_df = self.rows.withColumn("sample", self.sample_number())
        return indexed_df.selectExpr(
            "sample", self.outcome, self.weight, *term_exprs, *extra_cols
        )

    def features(self) -> Column:
        """Return an array column with each row's values for its sample's terms."""
        array_exprs = [
            f"array({', '.join(map(term_sql, sample.terms))})"
            for sample in self.samples
        ]
        sample_id = self.sample_number()
        branches = (
            when(sample_id == i, F.expr(expr).cast("array<double>"))
            for i, expr in enumerate(array_exprs)
        )
        return coalesce(*branches, lit(None).cast("array<double>"))

    def table(self, rows: Iterable[Sequence], schema: str) -> DataFrame:
        """Build a small result table from rows prefixed with sample labels, coalesced to write a single file."""
        label_schema = self.rows.select(self.by).schema.toNullable().toDDL()
        return create_local_dataframe(
            self.rows.sparkSession, rows, f"{label_schema}, {schema}"
        ).coalesce(1)


def build_design(
    df: DataFrame,
    by: list[str],
    numeric_terms: Callable[[Row], Sequence[str]],
    factors: Sequence[str] = (),
    max_samples: int = 10_000,
    max_levels: int = 200,
) -> Design:
    """Build a design with one sample per `by` group, each with an intercept, numeric terms and factor dummies.

    Factor levels are determined per sample, with the lowest as the reference level. Models and their
    terms are held in driver memory, so a ValueError is raised before collecting any levels if there are more
    than `max_samples` samples or `max_levels` levels of a factor in a sample. A null in `by` also raises.
    """
    level_counts = [count_distinct(name).alias(name) for name in factors]
    groups = (
        df.groupBy(by).agg(count("*"), *level_counts).limit(max_samples + 1).collect()
    )
    if len(groups) > max_samples or any(
        group[name] > max_levels for group in groups for name in factors
    ):
        raise ValueError(
            f"There are more than {max_samples} samples or {max_levels} levels of a factor"
        )
    if any(None in group[: len(by)] for group in groups):
        raise ValueError(
            f"Some rows have a null in {', '.join(by)} and so belong to no sample; drop or label them"
        )
    if factors:
        groups = (
            df.groupBy(by)
            .agg(*(sort_array(collect_set(name)).alias(name) for name in factors))
            .collect()
        )
    samples = []
    for group in sorted(groups):
        dummies = [f"{name}={level}" for name in factors for level in group[name][1:]]
        samples.append(
            Sample(group[: len(by)], (INTERCEPT, *numeric_terms(group), *dummies))
        )
    return Design(df, by, samples)


def split_term(term: str) -> tuple[str, str | None]:
    """Split a term into its variable and level. The level is None unless the term is a dummy."""
    variable, is_dummy, level = term.partition("=")
    return variable, level if is_dummy else None


def term_sql(term: str) -> str:
    variable, level = split_term(term)
    if term == INTERCEPT:
        return "1Y"
    return (
        f"`{variable}`"
        if level is None
        else f"tinyint(`{variable}` = {_quote_sql_string(level)})"
    )


def label_index(by: list[str], labels: Sequence[tuple]) -> Column:
    """Return the zero-based index of the row's `by` values in `labels`, or -1 if not found."""
    label_array = lit(["|".join(map(str, label)) for label in labels]).cast(
        "array<string>"
    )
    return (array_position(label_array, concat_ws("|", *by)) - 1).cast("int")


def matrix_literal(rows: Iterable[Iterable[float | None]], dtype: str) -> Column:
    """Return a small constant matrix as a nested array literal."""
    arrays = (
        f"array({', '.join('NULL' if value is None else f'{value!r}D' for value in row)})"
        for row in rows
    )
    return F.expr(f"cast(array({', '.join(arrays)}) AS array<array<{dtype}>>)")


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
