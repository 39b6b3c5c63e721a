"""JSON training configuration: the learner, its hyperparameters and the feature encoding."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsieve.ml.preprocessor import DEFAULT_SCHEME, get_scheme_blocks
from cardsieve.ml.training import CANDIDATES, Candidate
from cardsieve.names import TARGET_ENCODED
from cardsieve.operators.encoding import SMOOTHING
from cardsieve.operators.out_of_fold import compare_smoothings
from cardsieve.sources.folder import read_json

AUTO_SMOOTHING = "chosen"


@dataclass(frozen=True)
class TrainingConfig:
    """Training options. `smoothing` is one value, a value per column, or 'chosen' to tune each on the training set."""

    learner: str = "boosted"
    settings: Mapping[str, Any] = field(default_factory=dict)
    scheme: str = DEFAULT_SCHEME
    target_columns: Sequence[str] = TARGET_ENCODED
    smoothing: float | str | Mapping[str, float] = SMOOTHING

    @classmethod
    def read(cls, spark: SparkSession, path: str | None) -> TrainingConfig:
        """Load the configuration from `path`, or the packaged default if no path is given."""
        default_file = files(__package__) / "training_config.json"
        return cls(
            **(
                read_json(spark, str(path))
                if path
                else json.loads(default_file.read_text())
            )
        )

    def candidate(self) -> Candidate:
        by_name = {candidate.name: candidate for candidate in CANDIDATES}
        if self.learner not in by_name:
            raise ValueError(
                f"unknown learner {self.learner!r}; choose from {', '.join(by_name)}"
            )
        return by_name[self.learner].configured(self.settings)

    def encoded_columns(self) -> list[str]:
        """Return the columns to target-encode, or an empty list if the scheme has no target encoding."""
        return (
            list(self.target_columns)
            if "target" in get_scheme_blocks(self.scheme)
            else []
        )

    def smoothing_by_column(self, train_df: DataFrame) -> dict[str, float]:
        columns, smoothing = self.encoded_columns(), self.smoothing
        if smoothing == AUTO_SMOOTHING and columns:
            best_df = compare_smoothings(train_df, columns).where("chosen")
            smoothing = dict(best_df.select("column_name", "smoothing").collect())
        return {
            name: smoothing[name] if isinstance(smoothing, Mapping) else smoothing
            for name in columns
        }
