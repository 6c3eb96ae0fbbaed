"""Encode covariates as the numeric terms shared by all models.

Categorical covariates have unbounded cardinality, since any free text entered in a coded field becomes a level. Each
one stays a single column that tasks encode as integers, so query plans never need an expression per level.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from cohortmill.models.kernels import DesignColumns


@dataclass(frozen=True)
class Term:
    """A numeric covariate, or the indicator for one `level` of a categorical covariate.

    Models are fitted on `(value - centre) / scale` for numerical stability, and report coefficients on the original
    scale.
    """

    covariate: str
    level: str | None = None
    centre: float = 0.0
    scale: float = 1.0

    @property
    def name(self) -> str:
        return (
            self.covariate if self.level is None else f"{self.covariate}={self.level}"
        )


class Input(NamedTuple):
    """A model input column. If `levels` is set, strings are encoded as their 1-based index in it, or 0 if absent."""

    column: Column
    levels: Sequence[str] | None = None


class Coding:
    """The input columns for a set of terms, and each term's index in the parameter vector.

    The highest-cardinality categorical covariate defines the strata. Each stratum has its own intercept, and the
    intercepts come first. As they do not interact, time and memory grow only linearly with the number of strata.
    """

    def __init__(
        self, terms: Sequence[Term], stratified: bool = True, prefix: str = ""
    ) -> None:
        """Build the encoding. `prefix` qualifies the covariate names when they are fields of a struct."""
        levels, codes, self.inputs = {}, {}, {}
        for term in terms:
            name = prefix + term.covariate
            if term.level is None:
                self.inputs[name] = Input(
                    (col(name).cast("double") - term.centre) / term.scale
                )
            else:
                levels.setdefault(name, []).append(term.level)
                codes[term] = len(levels[name])
        self.inputs |= {
            name: Input(col(name), column_levels)
            for name, column_levels in levels.items()
        }

        strata = (
            max(levels, key=lambda name: len(levels[name]), default=None)
            if stratified
            else None
        )
        self.terms = terms
        self.dense_terms = [term for term in terms if prefix + term.covariate != strata]
        dense = [
            (prefix + term.covariate, codes.get(term)) for term in self.dense_terms
        ]
        self.columns = DesignColumns(dense, strata, 1 + len(levels.get(strata, ())))
        term_positions = codes | {
            term: self.columns.n_strata + idx
            for idx, term in enumerate(self.dense_terms)
        }
        self.positions = [term_positions[term] for term in terms]


class Design:
    """A profile of the `columns` present in a DataFrame: ranges of numeric columns and levels of string columns.

    String columns are categorical and must not be null. Their levels are collected lazily, when a model needs them.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        dtypes = dict(df.dtypes)
        self._rows = df
        self._is_text = {
            name: dtypes[name] == "string" for name in columns if name in dtypes
        }
        self._profiles: dict[str, list[Row]] = {}

    @property
    def n(self) -> int:
        first_column = next(iter(self._is_text))
        return sum(row.n for row in self._profile([first_column])[first_column])

    @property
    def numbers(self) -> dict[str, Row]:
        """The `mean`, `sd`, `low` and `high` of each numeric column with at least one non-null value."""
        return {
            name: stats[0]
            for name, stats in self._profile([]).items()
            if stats and stats[0].mean is not None
        }

    def levels(self, name: str) -> list[str]:
        return sorted(row.level for row in self._profile([name])[name])

    def terms(self, covariates: Sequence[str]) -> list[Term]:
        """Build terms for the available `covariates`, dropping the first sorted level as the reference level."""
        self._profile(covariates)
        terms = []
        for name in covariates:
            if self._is_text.get(name):
                terms += [Term(name, level) for level in self.levels(name)[1:]]
            elif name in self.numbers:
                terms.append(_numeric_term(self.numbers[name]))
        return terms

    def _profile(self, requested: Sequence[str]) -> dict[str, list[Row]]:
        """Profile all numeric columns and the `requested` string columns in one pass, skipping any already cached."""
        required = [
            name
            for name, is_text in self._is_text.items()
            if name in requested or not is_text
        ]
        if pending := [name for name in required if name not in self._profiles]:
            agg_exprs = [
                "count(*) n",
                "avg(value) mean",
                "stddev_pop(value) sd",
                "min(value) low",
                "max(value) high",
            ]
            unpivoted_df = unpivot_covariates(self._rows, pending)
            rows = (
                unpivoted_df.groupBy("covariate", "level")
                .agg(*map(expr, agg_exprs))
                .collect()
            )
            self._profiles = self._profiles | {
                name: [row for row in rows if row.covariate == name] for name in pending
            }
        return self._profiles


def unpivot_covariates(
    df: DataFrame, covariates: Iterable[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and `covariate`, with `id_columns` and a string `level` or numeric `value`."""
    level_sql = "'{0}', {0}, double(NULL)"
    numeric_sql = "'{0}', string(NULL), double({0})"
    dtypes = dict(df.dtypes)
    exprs = [
        (level_sql if dtypes[name] == "string" else numeric_sql).format(name)
        for name in covariates
    ]
    return df.selectExpr(
        *id_columns,
        f"stack({len(exprs)}, {', '.join(exprs)}) AS (covariate, level, value)",
    )


def _numeric_term(profile: Row) -> Term:
    if profile.low == profile.high:
        return Term(profile.covariate, centre=profile.low)
    if (profile.low, profile.high) == (0, 1):
        return Term(profile.covariate)
    return Term(profile.covariate, centre=profile.mean, scale=profile.sd)
