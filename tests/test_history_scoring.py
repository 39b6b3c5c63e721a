"""Tests for scoring requests and the live feed with the history model."""

import pyarrow.parquet as pq
import pytest

from cardsieve.ml.learners import Budget
from cardsieve.plans import live
from cardsieve.sources.tables import read_table
from tests.samples import write_tables

SMALL_BUDGET = Budget(rounds=3, depth=5)


def test_feed_scoring_requires_saved_model(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        live.stream_score_feed(spark, odd_dir, model_dir=str(tmp_path))
