import os
from pathlib import Path

import pytest

from cardsieve.operators import ordering
from cardsieve.session import build_session, map_concurrently
from cardsieve.sources.folder import Folder
from tests import samples
from tests.checks import records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A zone with daylight saving: wall-clock times must come out the same in any.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small tables full of ties, limits and faults."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def run_jobs(spark, data_dir, tmp_path_factory):
    """Runs jobs that take an out_dir side by side, and gives each one's rows and output folder."""

    def run(options_by_job):
        root = Folder(spark, str(tmp_path_factory.mktemp("jobs")))

        def run_one(job):
            out = root / job.__name__
            return records(job(spark, data_dir, out.path, **options_by_job[job])), out

        return dict(
            zip(options_by_job, map_concurrently(spark, run_one, options_by_job))
        )

    return run


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def tiny_segments(monkeypatch):
    """Cut even a few hundred rows into many segments, most of them shorter than a card's 50 recent rows."""
    monkeypatch.setattr(ordering, "MIN_SEGMENT_ROWS", 7)
    monkeypatch.setattr(ordering, "SEGMENTS_PER_TASK", 10)
