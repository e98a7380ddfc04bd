"""Lot filtering and feature derivation.

The lots table has one row per load of a lot. Three subsets are used throughout:

* *usable* rows are confirmed and have a mileage; all loads are included;
* *eligible* rows are the usable rows of auctions that qualify for training;
* *current* lots are the latest load of each lot, if that load is usable.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper, when

from gavelcast.columns import LABEL
from gavelcast.functions.dates import days_from_auction
from gavelcast.functions.vehicles import color_bucket, vehicle_age
from gavelcast.operators.cleaning import deduplicate_keep_last
from gavelcast.settings import CONFIRMED_STATE, Eligibility

# Maps source column names to their shorter feature names.
FEATURE_NAMES = {
    "familiadescripcion": "tipo",
    "nombremarca": "marca",
    "nombremodelo": "modelo",
    "nombreanio": "anio",
    "tipocombustibledescripcion": "comb",
}

# Columns needed to find a lot's latest load and check whether it is usable.
VERSION_COLUMNS = [
    "loteid",
    "remid",
    "fecha_carga",
    "estadobiendescripcion",
    "kilometraje",
]


def filter_usable_lots(lots: DataFrame) -> DataFrame:
    """Keep confirmed rows with a non-null mileage, without deduplicating."""
    return lots.where(reduce(and_, _lot_rules().values()))


def latest_loads(lots: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each lot, regardless of its state."""
    return deduplicate_keep_last(lots, ["loteid"], ["fecha_carga"])


def get_current_lots(lots: DataFrame, *columns: str) -> DataFrame:
    """Return each lot's latest load if it is usable. Pass the extra ``columns`` needed to reduce shuffle size."""
    return filter_usable_lots(
        latest_loads(lots.select(*VERSION_COLUMNS, *columns) if columns else lots)
    )


def is_closed() -> Column:
    """Check whether a row was loaded on or after its auction date (``remfecha``), meaning its bids are final."""
    return coalesce(days_from_auction("fecha_carga") >= 0, lit(False))


def has_allowed_id(rules: Eligibility) -> Column:
    """Check the rules that depend only on the auction id, so the predicate can be pushed down to any table scan."""
    auction_id = col("remid")
    is_allowed = (auction_id >= rules.first_auction) & ~auction_id.isin(
        list(rules.excluded_auctions)
    )
    return (
        is_allowed
        if rules.before_auction is None
        else is_allowed & (auction_id < rules.before_auction)
    )


def eligible_auctions(auctions: DataFrame, rules: Eligibility) -> DataFrame:
    """Return the id and date of auctions that pass every eligibility rule."""
    return auctions.where(reduce(and_, _auction_rules(rules).values())).select(
        "remid", "remfecha"
    )


def join_eligible_auctions(
    df: DataFrame, auctions: DataFrame, rules: Eligibility
) -> DataFrame:
    """Keep rows that belong to an eligible auction and add its date as ``remfecha``."""
    return df.join(eligible_auctions(auctions, rules), "remid")


def select_eligible(
    lots: DataFrame, auctions: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Return usable rows of eligible auctions, adding the auction date and filling null final bids with 0."""
    return join_eligible_auctions(filter_usable_lots(lots), auctions, rules).fillna(
        0, [LABEL]
    )


def with_exclusion_reason(
    lots: DataFrame, auctions: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Add ``reason``: the first rule that excludes the row from training, or ``eligible``."""
    checks = {"no_auction": col("_listed"), **_auction_rules(rules), **_lot_rules()}
    failure_reasons = [
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in checks.items()
    ]
    joined = lots.join(auctions.withColumn("_listed", lit(True)), "remid", "left")
    return joined.select(
        *lots.columns, coalesce(*failure_reasons, lit("eligible")).alias("reason")
    )


def with_auction_date(df: DataFrame, auctions: DataFrame) -> DataFrame:
    """Add ``remfecha``, which is null if the auction is missing or has no date."""
    return df.join(auctions.select("remid", "remfecha"), "remid", "left")


def join_dated_auctions(df: DataFrame, auctions: DataFrame) -> DataFrame:
    """Add ``remfecha``, dropping rows whose auction is missing or has no date."""
    return df.join(auctions.select("remid", "remfecha").dropna(), "remid")


def with_descriptions(lots: DataFrame, lookups: Iterable[DataFrame]) -> DataFrame:
    """Replace each lookup id with its description, which is null for null or unknown ids."""
    for lookup in lookups:
        join_key = lookup.columns[0]
        lots = lots.join(
            lookup.withColumnsRenamed(FEATURE_NAMES), join_key, "left"
        ).drop(join_key)
    return lots


def derive_lot_features(
    lots: DataFrame, lookups: Iterable[DataFrame] = ()
) -> DataFrame:
    """Derive features from the available source columns. Strings are not trimmed and blanks are preserved."""
    lots = with_descriptions(lots, lookups).withColumnsRenamed(FEATURE_NAMES)
    feature_exprs = {
        "tipo": upper("tipo"),
        "color": color_bucket(col("color")),
        "montomultas": coalesce("montomultas", lit(0.0)),
        LABEL: coalesce(LABEL, lit(0)),
    }
    return lots.withColumns(
        {name: expr for name, expr in feature_exprs.items() if name in lots.columns}
    )


def with_vehicle_age(lots: DataFrame) -> DataFrame:
    """Add ``antiguedad_vehiculo``. Requires the ``anio`` feature and the auction date."""
    return lots.withColumn(
        "antiguedad_vehiculo", vehicle_age(col("remfecha"), col("anio"))
    )


def _auction_rules(rules: Eligibility) -> dict[str, Column]:
    """Return the conditions an auction must pass, keyed by exclusion reason. Null counts as a failure."""
    name = upper("remnombre")
    return {
        "trial_name": reduce(
            and_, [~name.contains(word) for word in rules.trial_words], name.isNotNull()
        ),
        "other_kind": col("tipremid") == rules.auction_kind,
        "date_out_of_range": col("remfecha").between(rules.first_date, rules.as_of),
        "excluded_id": has_allowed_id(rules),
    }


def _lot_rules() -> dict[str, Column]:
    return {
        "no_mileage": col("kilometraje").isNotNull(),
        "not_confirmed": col("estadobiendescripcion") == CONFIRMED_STATE,
    }
