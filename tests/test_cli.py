import inspect
import re
from pathlib import Path

from cardsieve.cli import build_parser, find_jobs
from cardsieve.ml.learners import FULL_BUDGET


def test_every_job_is_documented():
    assert all(job.__doc__ for job in find_jobs().values())
    assert "card_velocity" in build_parser().format_help()


def test_jobs_default_to_full_training_budget():
    budget_params = (
        inspect.signature(job).parameters.get("budget") for job in find_jobs().values()
    )
    assert {param.default for param in budget_params if param} == {FULL_BUDGET}
