"""Table-wide cleaning: blanks, category levels, numbers and repeated keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct
from pyspark.sql.types import IntegralType

from gavelcast.columns import CATEGORICAL_COLUMNS
from gavelcast.functions.numbers import to_finite_double
from gavelcast.functions.text import OTHER, category_level, null_if_blank


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Turn empty and white-space-only values into null in every text column."""
    return rows.withColumns(
        {
            name: null_if_blank(col(name))
            for name, kind in rows.dtypes
            if kind == "string"
        }
    )


def category_levels(
    rows: DataFrame, names: Sequence[str] = CATEGORICAL_COLUMNS
) -> dict[str, Column]:
    """Each named column as a category level; a column that the rows lack is ``OTRO`` throughout."""
    present = set(rows.columns)
    return {
        name: (
            category_level(col(name).cast("string")) if name in present else lit(OTHER)
        )
        for name in names
    }


def normalize_levels(
    rows: DataFrame, names: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Replace or add the named columns as category levels."""
    return rows.withColumns(category_levels(rows, names))


def numeric_values(
    rows: DataFrame, names: Sequence[str], missing: float | None = 0.0
) -> dict[str, Column]:
    """Each named column as a double, with ``missing`` for absent, null, unreadable and non-finite values."""
    types = {field.name: field.dataType for field in rows.schema}
    fallback = lit(missing).cast("double")

    def value(name: str) -> Column:
        if name not in types:
            return fallback
        if isinstance(types[name], IntegralType):
            return expr(
                f"coalesce(double(`{name}`), double({'NULL' if missing is None else missing}))"
            )
        return coalesce(to_finite_double(col(name), types[name]), fallback)

    return {name: value(name) for name in names}


def drop_duplicate_columns(rows: DataFrame) -> DataFrame:
    """Keep the first of several columns with the same name."""
    names = rows.columns
    repeats = {
        position: f"_repeat_{position}"
        for position, name in enumerate(names)
        if name in names[:position]
    }
    if not repeats:
        return rows
    return rows.toDF(
        *[repeats.get(position, name) for position, name in enumerate(names)]
    ).drop(*repeats.values())


def deduplicate_keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    removed: str | None = None,
) -> DataFrame:
    """One row per key, the last by ``order``; the column named by ``removed`` counts the others.

    Null keys are equal. The remaining columns break ties, so a retried task picks the same row. Being an
    aggregate and not a window, this shrinks a much repeated key before the shuffle.
    """
    others = [name for name in rows.columns if name not in keys and name not in order]
    last = rows.groupBy(*keys).agg(
        F.max(struct(*order, *others)).alias("_last"), count("*").alias("_rows")
    )
    columns = [name if name in keys else f"_last.{name}" for name in rows.columns]
    return last.selectExpr(*columns, *([f"_rows - 1 AS {removed}"] if removed else []))
