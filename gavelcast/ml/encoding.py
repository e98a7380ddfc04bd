"""Encode feature rows as numeric vectors.

The encoder is fitted once on the training data and saved with the model. It is never refitted during
scoring, so the auction being scored cannot add, drop or reorder features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    broadcast,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    unwrap_udt,
    when,
)

from gavelcast.columns import CATEGORICAL_COLUMNS, LABEL
from gavelcast.functions.text import category_level
from gavelcast.operators.cleaning import (
    category_levels,
    drop_duplicate_columns,
    numeric_values,
)
from gavelcast.operators.ranking import number_rows
from gavelcast.session import create_local_df
from gavelcast.sources.locations import Location
from gavelcast.sources.workspace import fits_broadcast, materialize

FEATURES = "features"
LEVELS_SCHEMA = "indicator int, feature string, source_column string"
FEATURE_LIST_SCHEMA = "feature_index int, feature string, source_column string"

# Memory overhead per level, excluding its text.
LEVEL_OVERHEAD_BYTES = 64


def with_label(df: DataFrame) -> DataFrame:
    """Add the final bid count as the double column ``label``, filling missing values with 0."""
    if LABEL not in df.columns:
        raise ValueError(f"the training rows have no label column '{LABEL}'")
    return df.withColumn("label", numeric_values(df, [LABEL])[LABEL])


def features_as_struct(vectors: DataFrame) -> Column:
    """Return the ``features`` column as the struct underlying a Spark ML vector."""
    is_udt = isinstance(vectors.schema[FEATURES].dataType, VectorUDT)
    return unwrap_udt(FEATURES).alias(FEATURES) if is_udt else col(FEATURES)


def level_counts(
    df: DataFrame,
    categorical_cols: Sequence[str] = tuple(CATEGORICAL_COLUMNS),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows (``n_rows``) per categorical column (``source_column``) and level (``category``).

    Raw values are aggregated first, so each is normalized once rather than once per row.
    """
    input_cols = set(df.columns)
    strings = df.selectExpr(
        *by,
        *[
            f"string({name if name in input_cols else 'NULL'}) AS {name}"
            for name in categorical_cols
        ],
    )
    raw_values = strings.unpivot(
        list(by), list(categorical_cols), "source_column", "text"
    )
    raw_counts = raw_values.groupBy(*by, "source_column", "text").count()
    level = category_level(col("text")).alias("category")
    return raw_counts.groupBy(*by, "source_column", level).agg(
        F.sum("count").alias("n_rows")
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes numeric features followed by one-hot indicators, dropping each categorical column's first level.

    ``levels`` maps the ``feature`` name of every known level to its 0-based ``indicator`` index, or null for a
    first level. Levels are free text of unbounded cardinality and length, so they stay in a DataFrame and
    are joined, never collected. ``level_bytes`` is the in-memory size of each column's levels.
    """

    numeric: tuple[str, ...]
    indicator_counts: dict[str, int]
    levels: DataFrame
    level_bytes: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        prefixes = tuple(f"{name}_" for name in self.indicator_counts)
        if len(set(self.numeric)) < len(self.numeric) or any(
            name.startswith(prefixes) for name in self.numeric
        ):
            raise ValueError(
                "numeric feature names must differ from each other and from indicator names"
            )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> FeatureEncoder:
        """Learn the levels of each categorical column, in code point order."""
        if not categorical_cols:
            return cls(
                tuple(numeric_cols),
                {},
                create_local_df(df.sparkSession, [], LEVELS_SCHEMA),
            )
        return cls.from_counts(
            level_counts(df, categorical_cols), numeric_cols, categorical_cols
        )

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> FeatureEncoder:
        """Fit from precomputed :func:`level_counts`, which may be split across several subsets of the data."""
        column_position = array_position(
            lit(list(categorical_cols)), col("source_column")
        )
        distinct_levels = (
            counts.select("source_column", "category")
            .distinct()
            .withColumn("place", column_position)
        )
        numbered = number_rows(distinct_levels, ["place", "category"], "number")
        n_bytes = F.sum(octet_length("category") + LEVEL_OVERHEAD_BYTES)
        column_stats = (
            numbered.groupBy("source_column").agg(F.count("*"), n_bytes).collect()
        )
        cardinalities = {name: count for name, count, _ in column_stats}
        level_bytes = dict.fromkeys(categorical_cols, 0) | {
            name: size for name, _, size in column_stats
        }
        first_level_indices = list(
            accumulate(
                (cardinalities.get(name, 0) for name in categorical_cols), initial=0
            )
        )

        # Shift the index down by one dropped first level per column, up to and including this level's column.
        indicator = when(
            ~col("number").isin(first_level_indices), col("number") - col("place")
        ).cast("int")
        feature = concat_ws("_", "source_column", "category")
        levels = numbered.select(
            indicator.alias("indicator"), feature.alias("feature"), "source_column"
        )
        indicator_counts = {
            name: max(cardinalities.get(name, 0) - 1, 0) for name in categorical_cols
        }
        return cls(tuple(numeric_cols), indicator_counts, levels, level_bytes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load an encoder written by :meth:`save`."""
        layout = (Location(spark, path) / "_layout.json").read_json()
        levels = spark.read.schema(LEVELS_SCHEMA).parquet(path)
        return cls(
            tuple(layout["numeric"]),
            layout["indicator_counts"],
            levels,
            layout.get("level_bytes", {}),
        )

    def save(self, path: str) -> None:
        """Write the levels and feature layout to a new directory."""
        self.levels.write.parquet(path)
        layout = {
            "numeric": self.numeric,
            "indicator_counts": self.indicator_counts,
            "level_bytes": self.level_bytes,
        }
        (Location(self.levels.sparkSession, path) / "_layout.json").create_json(layout)

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.numeric) + sum(self.indicator_counts.values())

    def feature_list(self) -> DataFrame:
        """Return ``feature_index``, ``feature`` and ``source_column`` for every feature."""
        numeric_rows = [(index, name, name) for index, name in enumerate(self.numeric)]
        indicators = self.levels.dropna().withColumn(
            "indicator", col("indicator") + len(self.numeric)
        )
        return create_local_df(
            self.levels.sparkSession, numeric_rows, FEATURE_LIST_SCHEMA
        ).union(indicators)

    def with_numeric(self, numeric_cols: Sequence[str]) -> FeatureEncoder:
        """Return a copy with different numeric features, reusing the levels to avoid another scan."""
        return replace(self, numeric=tuple(numeric_cols))

    def matrix(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return a readable encoding: numeric columns, the indices of active ``indicators`` and ``n_unseen``."""
        indices_sql = ", ".join(
            f"_indicator_{name} + {len(self.numeric)}" for name in self.indicator_counts
        )
        n_unseen_sql = " + ".join(
            ["0", *(f"int(_level_{name} IS NULL)" for name in self.indicator_counts)]
        )
        return self._encode(drop_duplicate_columns(df)).selectExpr(
            *keep,
            *[
                f"_numbers[{index}] AS {name}"
                for index, name in enumerate(self.numeric)
            ],
            f"array_compact(array({indices_sql})) AS indicators",
            f"{n_unseen_sql} AS n_unseen",
        )

    def vectors(self, df: DataFrame) -> DataFrame:
        """Add the encoded ``features`` vector, leaving the input columns unchanged."""
        df = drop_duplicate_columns(df)
        offsets = accumulate(self.indicator_counts.values(), initial=0)
        # First and unseen levels get an out-of-range index, which encodes as all zeros.
        index_cols = {
            f"_slot_{name}": (
                expr(f"coalesce(_indicator_{name} - {offset}, {count})"),
                count,
            )
            for (name, count), offset in zip(self.indicator_counts.items(), offsets)
            if count
        }
        encoded = self._encode(df).select(
            "*",
            _with_ml_metadata(
                array_to_vector(col("_numbers")), "_dense", num_attrs=len(self.numeric)
            ),
            *[
                _with_ml_metadata(index, name, type="nominal", num_vals=count)
                for name, (index, count) in index_cols.items()
            ],
        )
        one_hot_cols = [f"{name}_hot" for name in index_cols]
        if index_cols:
            one_hot_encoder = OneHotEncoder(
                inputCols=list(index_cols),
                outputCols=one_hot_cols,
                handleInvalid="keep",
            )
            encoded = one_hot_encoder.fit(encoded).transform(encoded)
        assembled = VectorAssembler(
            inputCols=["_dense", *one_hot_cols], outputCol="_vector"
        ).transform(encoded)
        # Trees find the same splits whether or not an indicator is declared categorical, but are faster if it is not.
        vectors = assembled.select(
            "*", _with_ml_metadata(col("_vector"), FEATURES, num_attrs=self.size)
        )
        return vectors.drop(*set(assembled.columns) - set(df.columns))

    def plain_vectors(self, df: DataFrame, compact: bool = True) -> DataFrame:
        """Like :meth:`vectors`, but in the :func:`features_as_struct` format, which suffices for this library's trees.

        Built-in expressions are cheaper than ``VectorAssembler`` and do not block predicate pushdown.
        Disable ``compact`` for vectors that are neither stored nor hashed: keeping zeros is cheaper than removing them.
        """
        df = drop_duplicate_columns(df)
        n_numeric = len(self.numeric)
        indices_sql = ", ".join(
            [
                "-1",
                *(
                    f"nvl(_indicator_{name} + {n_numeric}, -1)"
                    for name in self.indicator_counts
                ),
            ]
        )
        values_sql = "concat(array_remove(_numbers, 0D), array_repeat(1D, size(_set)))"
        zeros_sql = f"array_repeat(0, {self.size - n_numeric})"
        one_hot_sql = f"transform({zeros_sql}, (zero, place) -> double(array_contains(_set, place + {n_numeric})))"
        format_struct = "named_struct('type', {}Y, 'size', int({}), 'indices', CAST({} AS array<int>), 'values', {})".format
        vector_sql = format_struct(0, self.size, "concat(_filled, _set)", values_sql)
        if not compact:
            numeric_indices_sql = f"slice(sequence(0, {n_numeric}), 1, {n_numeric})"
            vector_sql = format_struct(
                0,
                self.size,
                f"concat({numeric_indices_sql}, _set)",
                "concat(_numbers, array_repeat(1D, size(_set)))",
            )
        # Spark ML uses the dense format unless the sparse one is smaller. Sizes here are in 4-byte units.
        elif 3 * (n_numeric + len(self.indicator_counts)) + 4 >= 2 * self.size:
            dense_sql = format_struct(
                1, "NULL", "NULL", f"concat(_numbers, {one_hot_sql})"
            )
            vector_sql = f"if(3 * size({values_sql}) + 4 < {2 * self.size}, {vector_sql}, {dense_sql})"
        prepared = df.withColumn("_filled", self._filled_places(df)) if compact else df
        encoded = self._encode(prepared).withColumn(
            "_set", expr(f"array_remove(array({indices_sql}), -1)")
        )
        return encoded.selectExpr("*", f"{vector_sql} AS {FEATURES}").drop(
            *set(encoded.columns) - set(df.columns)
        )

    def stored_vectors(
        self, labelled_df: DataFrame, *keep: str, plain: bool = False
    ) -> DataFrame:
        """Materialize each row's lot id, label and vector for estimators that make multiple passes.

        The cheaper ``plain`` vectors are sufficient unless a Spark ML estimator will read them.
        """
        vectors = (
            self.plain_vectors(labelled_df) if plain else self.vectors(labelled_df)
        )
        return materialize(
            vectors.select("loteid", "label", FEATURES, *keep), "vectors"
        )

    def _filled_places(self, df: DataFrame) -> Column:
        """Return the indices of nonzero numeric features. Per-column checks support codegen; array filters do not."""
        values = numeric_values(df, self.numeric).values()
        indices = [
            when(value != 0, index).otherwise(-1) for index, value in enumerate(values)
        ]
        return array_remove(array(lit(-1), *indices), -1)

    def _encode(self, df: DataFrame) -> DataFrame:
        """Pack numeric features into one array, which is cheap to carry through joins, and look up categorical levels.

        Columns with small level tables share one broadcast; each remaining column requires a shuffle.
        """
        encoded = df.withColumn(
            "_numbers", array(*numeric_values(df, self.numeric).values())
        )
        broadcast_cols = [
            name for name, size in self.level_bytes.items() if fits_broadcast(size)
        ]
        broadcast_levels = broadcast(
            self.levels.where(col("source_column").isin(broadcast_cols))
        )
        for name, level in category_levels(df, list(self.indicator_counts)).items():
            levels = (
                broadcast_levels
                if name in broadcast_cols
                else self.levels.where(col("source_column") == name)
            )
            lookup = levels.selectExpr(
                f"feature AS _level_{name}", f"indicator AS _indicator_{name}"
            )
            encoded = encoded.join(
                lookup, concat(lit(f"{name}_"), level) == col(f"_level_{name}"), "left"
            )
        return encoded


def _with_ml_metadata(column: Column, name: str, **attributes: int | str) -> Column:
    """Attach size metadata to a column, so Spark ML does not have to scan the data to infer it."""
    return column.alias(name, metadata={"ml_attr": attributes})
