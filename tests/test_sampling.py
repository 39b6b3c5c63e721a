import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from cardsieve.functions.parsing import parse_time
from cardsieve.names import TIME
from cardsieve.operators.resampling import undersample
from cardsieve.operators.sampling import (
    assign_random_folds,
    sample_exact,
    split_stratified,
)
from cardsieve.plans import ingestion, splitting
from tests.checks import index_by_key, records
from tests.samples import write_tables


def make_labelled_df(spark, size):
    """Create a DataFrame with every tenth row labelled as fraud."""
    return spark.range(size).select(
        col("id").alias("row_id"), (col("id") % 10 == 0).cast("int").alias("is_fraud")
    )


@pytest.mark.parametrize(
    ("size", "drawn"), [(0, 0), (1, 0), (5, 2), (15, 4), (20_000, 6000)]
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, size, drawn):
    assert sample_exact(make_labelled_df(spark, size), 0.3).count() == drawn


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = make_labelled_df(spark, 5000)
    sampled_ids = set(index_by_key(sample_exact(df, 0.3), "row_id"))
    assert sampled_ids == set(
        index_by_key(
            sample_exact(df.orderBy(desc("row_id")).repartition(7), 0.3), "row_id"
        )
    )
    assert sampled_ids != set(index_by_key(sample_exact(df, 0.3, seed=1), "row_id"))
    assert all(
        abs(count - 300) < 3 * math.sqrt(1000)
        for count in Counter(i // 1000 for i in sampled_ids).values()
    )


@pytest.mark.parametrize(
    ("size", "sizes"),
    [(1, [1]), (3, [2, 1]), (7, [3, 2, 2]), (5003, [1001] * 3 + [1000] * 2)],
)
def test_folds_are_balanced_with_remainder_in_first_folds(spark, size, sizes):
    assert Counter(
        row.fold
        for row in assign_random_folds(make_labelled_df(spark, size), 5).collect()
    ) == dict(enumerate(sizes))


@pytest.mark.parametrize("size", [1, 14, 3001])
def test_stratified_split_preserves_fraud_rate(spark, size):
    held_out = (
        split_stratified(make_labelled_df(spark, size), 0.2)
        .where("split = 'validation'")
        .collect()
    )
    assert len(held_out) == math.ceil(size / 5)
    assert (
        abs(
            sum(row.is_fraud for row in held_out)
            - len(held_out) * math.ceil(size / 10) / size
        )
        < 1
    )


@pytest.mark.parametrize(("ratio", "legit"), [(1.0, 100), (0.2, 500), (0.1, 900)])
def test_undersampling_keeps_every_fraud(spark, ratio, legit):
    assert Counter(
        row.is_fraud
        for row in undersample(make_labelled_df(spark, 1000), ratio).collect()
    ) == {1: 100, 0: legit}


@pytest.mark.parametrize(
    "job", [ingestion.sample_transactions, ingestion.earliest_transactions]
)
def test_written_samples_are_complete_and_sorted_by_time(
    spark, data_dir, tmp_path, job
):
    sampled_rows = records(job(spark, data_dir, str(tmp_path), share=0.25))
    for source, count in Counter(row["source"] for row in sampled_rows).items():
        raw, written = (
            pq.read_table(f"{folder}/{source}.parquet")
            for folder in (data_dir, tmp_path)
        )
        assert count == written.num_rows == round(raw.num_rows / 4)
        assert written.column_names == raw.column_names
        written_df = spark.createDataFrame(written.select([TIME]))
        timestamps = (
            written_df.select(parse_time(col(TIME)).alias(TIME)).dropna().collect()
        )
        assert timestamps == sorted(timestamps)


def test_sampling_rejects_overwriting_input_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="another out_dir"):
        ingestion.sample_transactions(
            spark, write_tables(tmp_path), f"{tmp_path.as_uri()}/"
        )


def test_randomized_jobs_sample_from_expected_splits(spark, data_dir):
    clean = index_by_key(
        splitting.chronological_split(spark, data_dir).where("source = 'txn_train'"),
        "row_id",
    )
    train_ids = {row_id for row_id, row in clean.items() if row["split"] == "train"}
    fraud_ids = {row_id for row_id in train_ids if clean[row_id]["is_fraud"]}

    assert set(
        index_by_key(splitting.stratified_split(spark, data_dir), "row_id")
    ) == set(clean)
    sampled_ids = set(
        index_by_key(splitting.undersample_majority(spark, data_dir), "row_id")
    )
    assert fraud_ids <= sampled_ids <= train_ids and len(sampled_ids) == 6 * len(
        fraud_ids
    )

    folds = index_by_key(splitting.random_folds(spark, data_dir), "row_id")
    month_counts = Counter(clean[row_id][TIME].month for row_id in folds)
    month_fold_counts = Counter(
        (clean[row_id][TIME].month, row["fold"]) for row_id, row in folds.items()
    )
    assert set(folds) == train_ids
    assert all(
        abs(n - month_counts[month] / 5) <= 3 * math.sqrt(month_counts[month])
        for (month, _), n in month_fold_counts.items()
    )
