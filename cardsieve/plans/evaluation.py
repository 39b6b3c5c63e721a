"""Jobs that evaluate models from their logged scores, without any training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, desc, weekday

from cardsieve.functions.features import add_row_features
from cardsieve.functions.numeric import is_probability
from cardsieve.functions.verdicts import reasons, format_reasons, decision_columns
from cardsieve.names import LABEL, TEST, TIME, VALIDATION
from cardsieve.operators import fold_statistics, voting
from cardsieve.operators.deliveries import (
    deduplicate_deliveries,
    get_served_probabilities,
)
from cardsieve.operators.groups import broadcast_or_salted_join
from cardsieve.operators.ranking import (
    Ranking,
    estimate_auc,
    build_classification_report,
    select_valid_scores,
)
from cardsieve.operators.splits import filter_splits
from cardsieve.sources.scratch import materialize, resolve_output_folder
from cardsieve.sources.tables import read_table


def evaluate_models(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] | None = None
) -> DataFrame:
    """Compute each model's validation average precision, ROC-AUC, lift and metrics at its best-F1 threshold."""
    scores_df = _scores(spark, data_dir, VALIDATION)
    return Ranking.of(
        scores_df.where(col("model").isin(*models)) if models else scores_df, ["model"]
    ).at_best_f1()


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each model and split."""
    return Ranking.of(_scores(spark, data_dir), ["model", "split"]).curve()


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision (within 0.01) and ROC-AUC (within 0.002) from histograms, without sorting scores."""
    auc_df = estimate_auc(_scores(spark, data_dir), ["model", "split"])
    return auc_df.drop("lift").withColumnsRenamed(
        {"pr_auc": "approx_pr_auc", "roc_auc": "approx_roc_auc"}
    )


def recall_floor_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 80, 90, 95, 100)
) -> DataFrame:
    """Find the highest threshold that meets each recall target on validation, and its alert volume."""
    return Ranking.of(_scores(spark, data_dir, VALIDATION), ["model"]).at_recall_floors(
        percents
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics at its validation threshold, and the change in average precision."""
    thresholds_df = _load_thresholds(spark, data_dir).select(
        "model", "threshold", col("pr_auc").alias("before")
    )
    test_metrics_df = Ranking.of(_scores(spark, data_dir, TEST), ["model"]).at(
        thresholds_df
    )
    return test_metrics_df.withColumn(
        "pr_auc_change", col("pr_auc") - col("before")
    ).drop("flagged", "before")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1 on the test split, with their averages and the accuracy."""
    return build_classification_report(holdout_evaluation(spark, data_dir), ["model"])


def weekly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly ranking metrics and fraud rate, to distinguish model degradation from a low-fraud period."""
    deliveries_df = deduplicate_deliveries(
        read_table(spark, data_dir, "txn_feed"), [TIME, "arrived_at"]
    )
    day = col(TIME).cast("date")
    weeks_df = deliveries_df.where(col(TIME) <= col("arrived_at")).select(
        "trans_num", date_sub(day, weekday(day)).alias("week_start")
    )
    auc_df = Ranking.of(
        _scores(spark, data_dir).join(weeks_df, "trans_num"), ["model", "week_start"]
    ).areas()
    fraud_rate = (col("n_fraud") / col("n_rows")).alias("fraud_rate")
    return auc_df.select(
        "model",
        "week_start",
        "n_rows",
        "n_fraud",
        fraud_rate,
        "pr_auc",
        "roc_auc",
        "lift",
    )


def verdicts_and_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a verdict, review flag and risk band to each test score, using its model's validation threshold."""
    logged_df = filter_splits(read_table(spark, data_dir, "model_scores"), TEST).where(
        is_probability(col("probability"))
    )
    scores_df = logged_df.select("trans_num", "model", "probability").distinct()
    joined_df = broadcast_or_salted_join(
        scores_df, _load_thresholds(spark, data_dir), ["model"], spread=["trans_num"]
    )
    return joined_df.select(
        "trans_num", "model", *decision_columns(col("probability"), col("threshold"))
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule-based reason codes for each transaction scored by the served model."""
    explanation = reasons(col("probability")).alias("reasons")
    return _load_scored_transactions(spark, data_dir).select(
        "trans_num", "probability", explanation
    )


def explain_scores_in_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the reasons from `explain_scores` as sentences for analysts, including the transaction's values."""
    explanation = format_reasons(col("probability")).alias("explanation")
    return _load_scored_transactions(spark, data_dir).select(
        "trans_num", "probability", explanation
    )


def ensemble_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hard, soft and weighted votes of the three tree models for each validation transaction."""
    return _compute_votes(spark, data_dir)[0]


def ensemble_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each voting method with the best single tree model. Writes 'voting.csv' and the member weights."""
    out = resolve_output_folder(spark, out_dir)
    votes_df, members = _compute_votes(spark, data_dir)
    out.write_json("member_weights", voting.member_weights(members))
    return out.write_report(
        "voting",
        materialize(voting.compare_votings(votes_df, members)).orderBy(desc("pr_auc")),
    )


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and ranking metrics per configuration and fold from logged cross-validation scores."""
    return Ranking.of(
        select_valid_scores(read_table(spark, data_dir, "cv_scores")),
        ["config", "fold"],
    ).areas()


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each configuration's metrics and their variability across the logged cross-validation folds."""
    return fold_statistics.summarize_folds(cv_fold_metrics(spark, data_dir))


def cv_paired_test(
    spark: SparkSession, data_dir: str, *, baseline: str = "untuned"
) -> DataFrame:
    """Compare each configuration with the baseline using a paired significance test across folds."""
    return fold_statistics.compare_with_baseline(
        materialize(cv_fold_metrics(spark, data_dir)), baseline
    )


def _scores(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    logged_df = read_table(spark, data_dir, "model_scores")
    return select_valid_scores(filter_splits(logged_df, split) if split else logged_df)


def _load_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per model that has a threshold, materialized so Spark knows its size when planning the join."""
    return materialize(
        evaluate_models(spark, data_dir).select("model", "threshold", "pr_auc").dropna()
    )


def _compute_votes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[voting.Member]]:
    metrics_df = evaluate_models(spark, data_dir, models=voting.TREE_MODELS).select(
        "model", "threshold", "pr_auc"
    )
    members_by_name = {row.model: voting.Member(*row) for row in metrics_df.collect()}
    members = [
        members_by_name.get(name, voting.Member(name)) for name in voting.TREE_MODELS
    ]
    logged_df = filter_splits(read_table(spark, data_dir, "model_scores"), VALIDATION)
    votes_df = voting.add_votes(voting.line_up(logged_df, members), members)
    return (
        votes_df.select("trans_num", LABEL, "votes", *voting.VOTINGS.values()),
        members,
    )


def _load_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first delivery of each transaction, unvalidated, with its row features and served probability."""
    input_cols = [
        TIME,
        "amt",
        "category",
        "dob",
        "city_pop",
        "lat",
        "long",
        "merch_lat",
        "merch_long",
    ]
    transactions_df = add_row_features(
        deduplicate_deliveries(read_table(spark, data_dir, "txn_feed"), input_cols)
    )
    return transactions_df.join(
        get_served_probabilities(read_table(spark, data_dir, "model_scores")),
        "trans_num",
    )
