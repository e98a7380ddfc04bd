"""Wide feature tables for training and scoring, and their numeric encoding.

Each job writes a table with one column per feature to ``output`` (a new workspace directory by default) and
returns the same rows in a compact form, with the categorical and curve columns packed into arrays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gavelcast.columns import (
    CATEGORICAL_COLUMNS,
    CUTOFF,
    LABEL,
    LOT_NUMERIC_COLUMNS,
    curve_columns,
    numeric_features,
)
from gavelcast.ml.encoding import FeatureEncoder, with_label
from gavelcast.operators.features import assemble_features
from gavelcast.operators.lots import (
    derive_lot_features,
    eligible_auctions,
    has_allowed_id,
    select_eligible,
    filter_usable_lots,
    with_auction_date,
    with_vehicle_age,
)
from gavelcast.session import run_concurrently
from gavelcast.settings import (
    CUTOFF_DAYS,
    DEFAULT_CUTOFF_DAY,
    VALIDATION_AUCTION,
    Eligibility,
)
from gavelcast.sources.schemas import FEATURE_TABLES, LOADED_TABLES
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import VersionedTable
from gavelcast.sources.workspace import write_result, materialize, scratch_path


def training_features(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
    output: str | None = None,
) -> DataFrame:
    """Build each eligible lot's attributes, market features, interest up to the cut-off day and final bids.

    ``rules`` specifies the as-of date and the upper auction bound. The returned rows are sorted by auction,
    as is the wide table when its files are read in filename order.
    """
    features_df = build_training_rows(Sources(spark, data_dir), [cutoff_day], rules)
    materialized_df = materialize(
        features_df.select(*wide_columns(cutoff_day, labelled=True)),
        "unordered-features",
    )

    def sort_by_auction(columns: list[str]) -> DataFrame:
        # The extra sort keys reduce skew by spreading a large auction, and even duplicates of one lot, across tasks.
        indexed_df = materialized_df.selectExpr(*columns, "_metadata.row_index")
        return indexed_df.orderBy("remid", "loteid", "row_index").drop("row_index")

    write_result(sort_by_auction(materialized_df.columns), "training-features", output)
    return sort_by_auction(packed_column_exprs(cutoff_day, labelled=True))


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    auction: int = VALIDATION_AUCTION,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    output: str | None = None,
) -> DataFrame:
    """Build unlabelled features for one auction's usable lots, regardless of the auction's name, type or date."""
    features_df = build_scoring_rows(
        Sources(spark, data_dir).of_auctions([auction]), [cutoff_day]
    )
    wide_df = write_result(
        features_df.select(*wide_columns(cutoff_day)), "scoring-features", output
    )
    return wide_df.selectExpr(*packed_column_exprs(cutoff_day))


def multi_cutoff_features(
    spark: SparkSession,
    data_dir: str,
    cutoff_days: Sequence[int] = CUTOFF_DAYS,
    rules: Eligibility = Eligibility(),
    output: str | None = None,
) -> DataFrame:
    """Build training features for several cut-off days in one pass and write them partitioned by ``dia_remate``."""
    features_df = build_training_rows(Sources(spark, data_dir), cutoff_days, rules)
    table = VersionedTable(
        spark,
        output or scratch_path(spark, "features-by-cutoff"),
        CUTOFF,
        rebalance=False,
    )
    table.replace(
        features_df.select(CUTOFF, *wide_columns(max(cutoff_days), labelled=True))
    )
    return table.read().selectExpr(
        CUTOFF, *packed_column_exprs(max(cutoff_days), labelled=True)
    )


def feature_columns(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
    output: str | None = None,
) -> DataFrame:
    """Return the model's ordered feature list and save it to ``output`` for scoring."""
    encoder = fit_encoder(Sources(spark, data_dir), cutoff_day, rules)
    encoder.save(output or scratch_path(spark, "feature-columns"))
    return encoder.feature_list()


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    rules: Eligibility = Eligibility(),
    output: str | None = None,
) -> DataFrame:
    """Build the random forest's training matrix: numeric features, indicators and label, with no missing values."""
    sources = Sources(spark, data_dir)
    features_df, encoder = run_concurrently(
        spark,
        lambda: build_training_rows(sources, [cutoff_day], rules),
        lambda: fit_encoder(sources, cutoff_day, rules),
    )
    matrix_df = encoder.matrix(
        with_label(features_df), keep=["remid", "loteid", "label"]
    )
    wide_df = write_result(matrix_df.drop("n_unseen"), "training-matrix", output)
    return wide_df.selectExpr(
        "remid", "loteid", "label", *_packed_matrix_exprs(cutoff_day)
    )


def scoring_matrix(
    spark: SparkSession,
    data_dir: str,
    auction: int = VALIDATION_AUCTION,
    cutoff_day: int = DEFAULT_CUTOFF_DAY,
    output: str | None = None,
) -> DataFrame:
    """Encode one auction using the feature list fitted on earlier auctions, and count its unseen category levels."""
    sources = Sources(spark, data_dir)
    features_df, encoder = run_concurrently(
        spark,
        lambda: build_scoring_rows(sources.of_auctions([auction]), [cutoff_day]),
        lambda: fit_encoder(sources, cutoff_day, Eligibility(before_auction=auction)),
    )
    wide_df = write_result(
        encoder.matrix(features_df, keep=["remid", "loteid"]), "scoring-matrix", output
    )
    return wide_df.selectExpr(
        "remid", "loteid", *_packed_matrix_exprs(cutoff_day), "n_unseen"
    )


def build_training_rows(
    sources: Sources,
    cutoff_days: Sequence[int],
    rules: Eligibility = Eligibility(),
    lookups: bool = True,
) -> DataFrame:
    """Build wide, labelled rows for eligible lots. Disable ``lookups`` if categorical features are not needed."""
    sources = sources.check(
        FEATURE_TABLES if lookups else ["auctions", *LOADED_TABLES]
    ).where(has_allowed_id(rules))
    lots = derive_lot_features(
        select_eligible(sources.lots, sources.auctions, rules),
        sources.lookups if lookups else [],
    )
    eligible_df = eligible_auctions(sources.auctions, rules)
    curve, projections = (
        df.join(eligible_df, "remid", "left_semi")
        for df in (sources.curve, sources.projections)
    )
    return assemble_features(with_vehicle_age(lots), curve, projections, cutoff_days)


def build_scoring_rows(sources: Sources, cutoff_days: Sequence[int]) -> DataFrame:
    """Build wide rows for all usable lots in ``sources``, including their load time and auction date."""
    sources.check(FEATURE_TABLES)
    lots = derive_lot_features(
        with_auction_date(filter_usable_lots(sources.lots), sources.auctions),
        sources.lookups,
    )
    return assemble_features(
        with_vehicle_age(lots), sources.curve, sources.projections, cutoff_days
    )


def fit_encoder(
    sources: Sources, cutoff_day: int, rules: Eligibility
) -> FeatureEncoder:
    """Fit the feature encoder on the eligible lots only; the wide table is not required."""
    lots = derive_lot_features(
        select_eligible(sources.lots, sources.auctions, rules), sources.lookups
    )
    return FeatureEncoder.fit(lots, numeric_features(cutoff_day))


def wide_columns(cutoff_day: int, labelled: bool = False) -> list[str]:
    """Return the stored feature table's column names: 108 for training at cut-off day -2, 107 for scoring."""
    return _layout(CATEGORICAL_COLUMNS, curve_columns(cutoff_day), labelled)


def packed_column_exprs(cutoff_day: int, labelled: bool = False) -> list[str]:
    """Return SQL expressions for :func:`wide_columns`, packing 93 columns into ``categories`` and ``curve`` arrays."""
    return _layout(
        [_array_expr(CATEGORICAL_COLUMNS, "categories")],
        [_array_expr(curve_columns(cutoff_day), "curve")],
        labelled,
    )


def _layout(categories: list[str], curve: list[str], labelled: bool) -> list[str]:
    id_cols = (
        ["patente", "remid", "loteid"] if labelled else ["remid", "patente", "loteid"]
    )
    lot_cols = [
        "anio",
        "kilometraje",
        "minimo",
        "montomultas",
        "vpca",
        *([LABEL] if labelled else []),
    ]
    count_cols = ["cant_similares_en_remate", "cant_lotes_en_remate"]
    concentration_cols = ["hhi_marca_remate", "concentracion_tipo_vpca"]
    return [
        *id_cols,
        *categories,
        *lot_cols,
        *count_cols,
        "antiguedad_vehiculo",
        *concentration_cols,
        *curve,
        "proyeccion_bi",
    ]


def _packed_matrix_exprs(cutoff_day: int) -> list[str]:
    indicators_expr = "array_join(cast(indicators AS array<string>), ',') AS indicators"
    return [
        *LOT_NUMERIC_COLUMNS,
        _array_expr(curve_columns(cutoff_day), "curve"),
        indicators_expr,
    ]


def _array_expr(columns: Sequence[str], alias: str) -> str:
    return f"array({', '.join(columns)}) AS {alias}"
