"""Accuracy metrics for published predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, when

from gavelcast.columns import CUTOFF, LABEL
from gavelcast.functions.metrics import error_metrics
from gavelcast.operators.lots import (
    get_current_lots,
    derive_lot_features,
    join_dated_auctions,
    is_closed,
)
from gavelcast.publishing.shaping import PREDICTION


def prediction_errors(
    published: DataFrame, lots: DataFrame, auctions: DataFrame
) -> DataFrame:
    """Compute ``bias``, MSE, MAE and R2 against the final bid counts, per auction and cut-off day.

    A prediction is evaluated once its lot has been auctioned; withdrawn and open lots count only towards
    ``n_published``. A positive bias means that the predictions were too high.
    """
    closed_lots = join_dated_auctions(
        derive_lot_features(get_current_lots(lots, LABEL)), auctions
    ).where(is_closed())
    joined = published.join(
        closed_lots.select("remid", "loteid", LABEL), ["loteid", "remid"], "left"
    )
    labelled = joined.withColumn(LABEL, when(col(PREDICTION).isNotNull(), col(LABEL)))
    return labelled.groupBy("remid", CUTOFF).agg(
        count("*").alias("n_published"),
        count(LABEL).alias("n_judged"),
        avg(col(PREDICTION) - col(LABEL)).alias("bias"),
        *error_metrics(LABEL, PREDICTION),
    )
