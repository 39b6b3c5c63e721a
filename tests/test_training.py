from threading import Barrier
from types import SimpleNamespace

from pyspark.sql.functions import col, lit, udf

from cardsieve.ml import training
from cardsieve.ml.training import BOOSTED, evaluate, train_concurrently
from cardsieve.names import LABEL, TRAIN
from cardsieve.operators.resampling import ClassCounts


def test_evaluate_scores_each_row_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def probability_udf(row_id):
        calls.add(1)
        return row_id / 10

    test_df = spark.range(10, numPartitions=1).withColumns(
        {"split": lit("test"), LABEL: (col("id") > 6).cast("int")}
    )
    model = SimpleNamespace(
        score=lambda df: df.withColumn("probability", probability_udf("id")),
        decision_threshold=0.5,
    )
    metrics = evaluate(model, SimpleNamespace(matrix=lambda split: test_df), "test")
    assert (metrics["tp"], metrics["fp"], calls.value) == (3, 2, 10)


def test_large_fit_runs_alone_and_small_fits_run_concurrently(spark, monkeypatch):
    capacity = spark.sparkContext.defaultParallelism * BOOSTED.learner.rows_per_core
    shares = [0.45, 2.0, 0.1, 0.2]
    small_fits_barrier = Barrier(3, timeout=10)
    running = []

    def fake_train(candidate, dataset):
        running.append(dataset.share)
        if dataset.share < 1:
            small_fits_barrier.wait()
        else:
            assert running == [dataset.share]
        running.remove(dataset.share)
        return dataset.share

    def make_dataset(share):
        counts = {TRAIN: ClassCounts(1, int(share * capacity))}
        return SimpleNamespace(encoded=spark.range(0), counts=counts, share=share)

    monkeypatch.setattr(training, "train", fake_train)
    assert (
        train_concurrently([(BOOSTED, make_dataset(share)) for share in shares])
        == shares
    )


def test_largest_fits_start_first_and_results_preserve_input_order(spark, monkeypatch):
    sizes = [100, 200, 300, 100, 200, 300]
    started = []

    def fake_train(candidate, dataset):
        started.append(dataset.counts[TRAIN].rows)
        return started[-1]

    monkeypatch.setattr(training, "train", fake_train)
    monkeypatch.setattr(training, "MAX_CONCURRENT_JOBS", 1)
    datasets = [
        SimpleNamespace(encoded=spark.range(0), counts={TRAIN: ClassCounts(0, size)})
        for size in sizes
    ]
    assert train_concurrently([(BOOSTED, dataset) for dataset in datasets]) == sizes
    assert started == sorted(sizes, reverse=True)
