"""A trained model bundled with its scoring artifacts, and the versioned store that serves it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.ml.classification import ClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from cardsieve.functions.verdicts import FALLBACK_THRESHOLD
from cardsieve.ml.model_files import load_classifier, save_classifier
from cardsieve.ml.preprocessor import PACKED_FEATURES, Preprocessor
from cardsieve.ml.tree_scores import TreeModel, fraud_probability
from cardsieve.session import run_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import create_small_dataframe
from cardsieve.sources.versions import VersionStore

TOP_FEATURES = 15


@dataclass(frozen=True)
class FraudModel:
    """A trained classifier with its preprocessor and metadata.

    `threshold` is the unrounded best-F1 validation threshold, or None if the validation split was missing a class.
    """

    name: str
    classifier: ClassificationModel
    preprocessor: Preprocessor
    threshold: float | None
    metadata: Mapping[str, Any]

    @classmethod
    def load(cls, folder: Folder) -> FraudModel:
        missing = [
            part
            for part in ("metadata.json", "classifier", "preprocessor")
            if not (folder / part).exists()
        ]
        if missing:
            raise FileNotFoundError(
                f"the model in {folder.path} lacks its {' and '.join(missing)}"
            )
        metadata = folder.read_json("metadata")
        classifier = load_classifier(folder / "classifier")
        preprocessor = Preprocessor.load(folder / "preprocessor")
        return cls(
            metadata.pop("name"),
            classifier,
            preprocessor,
            metadata.pop("threshold"),
            metadata,
        )

    def save(self, folder: Folder) -> None:
        run_concurrently(
            folder.spark,
            lambda: save_classifier(self.classifier, folder / "classifier"),
            lambda: self.preprocessor.save(folder / "preprocessor"),
        )
        folder.write_json(
            "metadata",
            {**self.metadata, "name": self.name, "threshold": self.threshold},
        )

    @property
    def validation(self) -> Mapping[str, Any]:
        """The validation metrics at `threshold`."""
        return self.metadata["validation"]

    @property
    def decision_threshold(self) -> float:
        return FALLBACK_THRESHOLD if self.threshold is None else self.threshold

    def with_metadata(self, **entries: Any) -> FraudModel:
        return replace(self, metadata={**self.metadata, **entries})

    def score(self, matrix: DataFrame, name: str = "probability") -> DataFrame:
        """Add a fraud probability column to the feature matrix."""
        if isinstance(self.classifier, TreeModel):
            return matrix.select(
                "*", fraud_probability(matrix.sparkSession, self.classifier).alias(name)
            )
        fraud_score = vector_to_array("probability")[1]
        return self.classifier.transform(matrix).select(
            *matrix.columns, fraud_score.alias(name)
        )

    def importances(self) -> np.ndarray:
        """Return normalised feature importances, using absolute coefficients for a linear model."""
        is_linear = isinstance(self.classifier, LogisticRegressionModel)
        weights = (
            self.classifier.coefficients
            if is_linear
            else self.classifier.featureImportances
        )
        importances = np.abs(weights.toArray())
        if self.classifier.getFeaturesCol() == PACKED_FEATURES:
            importances = self.preprocessor.unpack(importances)
        return importances / (importances.sum() or 1.0)

    def slots_by_importance(self) -> list[int]:
        return np.argsort(-self.importances(), kind="stable").tolist()

    def ranked_features(self, top_n: int | None = None) -> DataFrame:
        """Return feature_rank, feature and importance for the `top_n` most important features (all by default)."""
        importances = self.importances()
        catalog_df = self.preprocessor.catalog()
        rank_rows = [
            {"slot": slot, "feature_rank": rank, "importance": importances[slot]}
            for rank, slot in enumerate(self.slots_by_importance()[:top_n], 1)
        ]
        ranks_df = create_small_dataframe(
            catalog_df.sparkSession,
            rank_rows,
            "slot int, feature_rank int, importance double",
        )
        return (
            ranks_df.join(catalog_df, "slot")
            .select("feature_rank", "feature", "importance")
            .orderBy("feature_rank")
        )


class ModelStore:
    """Versioned storage for one model. Publishing is atomic, so a version's artifacts all come from the same run."""

    def __init__(self, folder: Folder):
        self._versions = VersionStore(folder)

    def publish(self, model: FraudModel) -> None:
        with self._versions.publish() as staging_folder:
            model.save(staging_folder)

    def serve(self, model: FraudModel) -> FraudModel:
        """Publish a model and return the saved copy."""
        self.publish(model)
        return self.load()

    def load(self) -> FraudModel:
        latest = self._versions.latest()
        if latest is None:
            raise FileNotFoundError(f"no saved model in {self._versions.folder.path}")
        return FraudModel.load(latest)

    def metadata(self) -> dict[str, Any]:
        """Return the latest version's metadata, or an empty dict if no version exists."""
        latest = self._versions.latest()
        return latest.read_json("metadata") if latest else {}
