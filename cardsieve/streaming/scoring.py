"""Score the live feed with the history model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cardsieve.ml.model import FraudModel
from cardsieve.ml.scoring import VERDICT_SCHEMA, predict
from cardsieve.operators.validation import faults
from cardsieve.sources.schemas import RECORD_SCHEMA
from cardsieve.streaming.feed import read_rejected_deliveries
from cardsieve.streaming.history import FEATURE_COLUMNS, FEATURE_SCHEMA, LiveCardHistory
from cardsieve.streaming.job import StreamingJob
from cardsieve.streaming.sinks import AppendOnlyTable


def start_feed_scoring(
    job: StreamingJob,
    accepted: AppendOnlyTable,
    model: FraudModel,
    history_df: DataFrame,
) -> LiveCardHistory:
    """Append predictions for valid transactions to 'predictions' once their card history features are final.

    Late, future and invalid deliveries go to 'quarantine' with their `errors` and are excluded from card history.
    """
    validated = accepted.follow().withColumn(
        "errors", faults(struct(*RECORD_SCHEMA.names), col("arrived_at"))
    )
    is_valid = col("errors") == ""
    job.append(
        "quarantine",
        validated.where(~is_valid).unionByName(
            read_rejected_deliveries(job).withColumnRenamed("outcome", "errors")
        ),
    )
    return LiveCardHistory(
        job,
        validated.where(is_valid),
        history_df,
        name="predictions",
        schema=f"{FEATURE_SCHEMA}, {VERDICT_SCHEMA}",
        finish=lambda features_df: predict(model, features_df, FEATURE_COLUMNS),
    )
