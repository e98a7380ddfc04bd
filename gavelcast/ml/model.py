"""The bid model: a forest bundled with its feature encoder and the cut-off day it was trained for."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from gavelcast.columns import numeric_features
from gavelcast.ml.encoding import FEATURES, FeatureEncoder, with_label
from gavelcast.ml.forest import ForestSettings, fit_forest_from_vectors
from gavelcast.ml.scorer import Forest
from gavelcast.operators.ranking import number_rows
from gavelcast.session import parallel_map, create_local_df
from gavelcast.sources.locations import Location
from gavelcast.sources.versioned import CommitLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BidModel:
    """Predicts a lot's final number of bids from its feature row.

    ``last_auction`` is the highest auction id in the training data. ``forest_path`` is the path of a loaded forest.
    """

    encoder: FeatureEncoder
    forest: Forest
    cutoff_day: int
    last_auction: int | None = None
    forest_path: str | None = None

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        cutoff_day: int,
        settings: ForestSettings = ForestSettings(),
        encoder: FeatureEncoder | None = None,
    ) -> BidModel:
        """Train on labelled feature rows, fitting an encoder on the same rows unless one is given."""
        labelled_df = with_label(features)
        encoder = encoder or FeatureEncoder.fit(features, numeric_features(cutoff_day))
        forest = fit_forest_from_vectors(
            encoder.plain_vectors(labelled_df), settings, rows=labelled_df
        )
        return cls(encoder, forest, cutoff_day, features.agg(F.max("remid")).first()[0])

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, cutoff_day: int | None = None
    ) -> BidModel:
        """Load the latest model version at ``path``, validating that it matches ``cutoff_day`` if given."""
        root = Location(spark, path)
        commit_log = CommitLog(root)
        version = commit_log.latest_version()
        if version == 0:
            raise FileNotFoundError(
                f"no model has been saved at {path}; train one first"
            )
        commit = commit_log.read(version)
        if cutoff_day not in (None, commit["cutoff_day"]):
            raise ValueError(
                f"the model at {path} is for cut-off day {commit['cutoff_day']}, not {cutoff_day}"
            )
        version_dir = root / commit["folder"]
        encoder = FeatureEncoder.load(spark, (version_dir / "features").path)
        forest_path = (version_dir / "forest").path
        forest = Forest.load(spark, forest_path)
        return cls(
            encoder,
            forest,
            commit["cutoff_day"],
            commit.get("last_auction"),
            forest_path,
        )

    def save(self, path: str) -> None:
        """Atomically publish a new model version at ``path``. Readers see the previous version until the commit."""
        root = Location(self.encoder.levels.sparkSession, path)
        commit_log = CommitLog(root)
        version = commit_log.latest_version() + 1
        version_dir = root.unique_child(f"v{version}")
        artifacts = {"forest": self.forest, "features": self.encoder}
        parallel_map(
            root.spark,
            lambda name: artifacts[name].save((version_dir / name).path),
            artifacts,
        )
        commit = {
            "folder": version_dir.name,
            "cutoff_day": self.cutoff_day,
            "last_auction": self.last_auction,
        }
        commit_log.write(version, commit)
        log.info(
            "saved version %d of the model at %s, with %d features",
            version,
            path,
            self.encoder.size,
        )

    def score(self, features: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the unrounded prediction. Missing features default to 0 and unseen levels encode as all zeros."""
        predictions = self.forest.transform(
            self.encoder.plain_vectors(features, compact=False)
        )
        return predictions.drop(FEATURES).withColumnRenamed("prediction", output_col)

    def score_wide(
        self, features: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        """Like :meth:`score`, but cheaper when all columns are kept: they pass through the joins as one struct."""
        return self.score(features.withColumn("_row", struct("*")), output_col).select(
            "_row.*", output_col
        )

    def importances(self) -> DataFrame:
        """Return each ``feature`` with its ``importance`` (share of error reduction) and 1-based rank (``place``)."""
        importances = self.forest.importances
        features = self.encoder.feature_list()
        nonzero_importances = create_local_df(
            features.sparkSession,
            [
                (int(index), float(importances[index]))
                for index in importances.nonzero()[0]
            ],
            "feature_index int, importance double",
        )
        joined = features.join(nonzero_importances, "feature_index", "left").fillna(
            0.0, ["importance"]
        )
        ranked = number_rows(joined, [desc("importance"), "feature"], "number")
        return ranked.select(
            "feature", "importance", (col("number") + 1).cast("int").alias("place")
        )


def model_path_for(models_dir: str, cutoff_day: int) -> str:
    """Return the model path for ``cutoff_day`` under ``models_dir``."""
    return f"{models_dir}/day{cutoff_day}"
