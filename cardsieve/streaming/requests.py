"""Streaming queries over scoring requests. Requests are never late, so these queries have no watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    struct,
    transform,
    when,
    zeroifnull,
)

from cardsieve.ml.model import FraudModel
from cardsieve.ml.scoring import PREDICTION_SCHEMA, predict
from cardsieve.operators.validation import accepted, faults, refused, validate
from cardsieve.sources.requests import (
    parse_requests,
    extract_typed_fields,
    parse_request_body,
)
from cardsieve.sources.schemas import REQUEST_SCHEMA
from cardsieve.sources.scratch import cached
from cardsieve.streaming.job import StreamingJob
from cardsieve.streaming.sinks import AppendOnlyTable, KeyedTable


def start_scoring(job: StreamingJob, model: FraudModel) -> AppendOnlyTable:
    """Append predictions for valid records to 'predictions', and invalid records to 'quarantine'."""
    validated = validate(parse_requests(job.arrivals(REQUEST_SCHEMA)))
    predictions = AppendOnlyTable(job.out / "predictions", PREDICTION_SCHEMA)
    quarantine = AppendOnlyTable(job.out / "quarantine", refused(validated).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            quarantine.write(refused(batch), batch_id)
            predictions.write(predict(model, accepted(batch)), batch_id)

    job.start("scoring", validated, write_batch)
    return predictions


def start_outcome_counts(job: StreamingJob) -> KeyedTable:
    """Count requests and their records by day, endpoint and outcome: 'ok', 'invalid' or 'unreadable'."""
    records = transform(
        "elements", lambda element: struct(*extract_typed_fields(element))
    )
    valid_records = F.filter(
        records, lambda record: faults(record, col("received_at")) == ""
    )
    requests = parse_request_body(job.arrivals(REQUEST_SCHEMA)).select(
        col("received_at").cast("date").alias("received_date"),
        "endpoint",
        zeroifnull(array_size("elements")).alias("records"),
        zeroifnull(array_size(valid_records)).alias("valid"),
    )
    outcome = when(col("records") == 0, "unreadable").when(
        col("valid") < col("records"), "invalid"
    )
    key = ["received_date", "endpoint", "outcome"]
    counts = (
        requests.withColumn("outcome", outcome.otherwise("ok"))
        .groupBy(*key)
        .agg(
            count("*").alias("n_requests"),
            F.sum("records").alias("n_records"),
            F.sum("valid").alias("n_valid_records"),
        )
    )
    return job.upsert("request_outcomes", counts, key)
