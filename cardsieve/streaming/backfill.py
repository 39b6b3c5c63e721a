"""Incrementally backfill a streaming job from a stored table that grows between runs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, size

from cardsieve.functions.clock import to_micros
from cardsieve.functions.constants import literal_array
from cardsieve.sources.folder import Folder
from cardsieve.sources.versions import VersionStore
from cardsieve.streaming.job import StreamingJob

DEFAULT_SLICES = 3

_QUANTILE_RELATIVE_ERROR = 0.01


@dataclass(frozen=True)
class Backfill:
    """A streaming job and the source rows not yet written to its landing folder.

    Progress is tracked by the landing folder itself, so a run can be interrupted at any point. The next run can
    resume even if the table has been extended or rewritten, or is sliced differently.
    """

    job: StreamingJob
    pending: DataFrame
    arrival_time: str

    @classmethod
    def plan(
        cls, out: Folder, df: DataFrame, id_col: str, arrival_col: str
    ) -> Backfill:
        """Plan a backfill that resumes the job in `out`. Rows are ordered by `arrival_col`, then the unique `id_col`.

        A new row that sorts before already landed rows could change finalized results. In that case the job is
        rebuilt from scratch in a versioned folder under 'rebuilt', leaving the existing tables unchanged.
        """
        rebuilds = VersionStore(out / "rebuilt")
        job_dir = rebuilds.latest() or out
        if VersionStore(job_dir / "landing").numbers():
            landed = out.spark.read.schema(df.schema).parquet(
                (job_dir / "landing").path, recursiveFileLookup=True
            )
            sort_key = array(to_micros(col(arrival_col)), id_col)
            is_newer = sort_key > literal_array(
                landed.agg(F.max(sort_key)).first()[0], "bigint"
            )
            if df.where(~is_newer).join(landed, id_col, "anti").isEmpty():
                df = df.where(is_newer)
            else:
                job_dir = rebuilds[len(rebuilds.numbers())].create()
        return cls(StreamingJob(job_dir / "landing", job_dir), df, arrival_col)

    def run(self, slices: int = DEFAULT_SLICES) -> None:
        """Land the pending rows in roughly equal slices by arrival time, and wait for the job to process them."""
        arrival = to_micros(col(self.arrival_time))
        quantiles = [i / slices for i in range(1, slices)]
        bounds = (
            self.pending.select(arrival.alias("time")).approxQuantile(
                "time", quantiles, _QUANTILE_RELATIVE_ERROR
            )
            if quantiles
            else []
        )
        slice_index = size(
            F.filter(literal_array(bounds, "double"), lambda bound: bound < arrival)
        )

        landed = VersionStore(self.job.landing)
        staging = self.job.landing.create_temporary(f"_next-{uuid.uuid4().hex}")
        staging.write_table(
            "rows", self.pending.withColumn("slice", slice_index), partition_by="slice"
        )
        for i in range(slices):
            if (partition := staging / "rows" / f"slice={i}").exists():
                partition.rename(landed[max(landed.numbers(), default=-1) + 1])
                self.job.take_in()
        self.job.catch_up()
