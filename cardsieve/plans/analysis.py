"""The whole study in one run, from the raw files to the final test score."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from cardsieve.ml.dataset import Dataset
from cardsieve.ml.learners import FULL_BUDGET, Budget
from cardsieve.ml.model import TOP_FEATURES, FraudModel
from cardsieve.ml.training import (
    CANDIDATES,
    to_metrics_dict,
    select_best_model,
    train_candidates,
)
from cardsieve.ml.voting import as_members, vote
from cardsieve.names import (
    BOTH_FILES,
    DEFAULT_SEED,
    LABEL,
    TEST,
    TRAIN_FILE,
    VALIDATION,
)
from cardsieve.operators import cleaning
from cardsieve.operators.distributions import report_outliers
from cardsieve.operators.ranking import Ranking, build_classification_report
from cardsieve.operators.voting import TREE_MODELS, compare_votings
from cardsieve.plans import profiles
from cardsieve.plans.inputs import (
    MODEL_INPUTS,
    split_with_row_features,
    union_per_source,
)
from cardsieve.plans.models import promote_best
from cardsieve.plans.studies import WIDEST_SCHEME, EncodingChoice, compare_resampling
from cardsieve.session import map_concurrently, run_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.scratch import materialize, resolve_output_folder
from cardsieve.sources.tables import read_table

_PROFILES = (
    profiles.file_summary,
    profiles.column_profile,
    profiles.invalid_value_counts,
    profiles.fraud_by_hour_and_weekday,
    profiles.night_versus_day,
    profiles.amount_by_class,
    profiles.amount_box_statistics,
    profiles.amount_histogram,
    profiles.category_risk,
    profiles.merchant_risk_spread,
    profiles.cardholder_demographics,
    profiles.age_histogram,
    profiles.label_correlations,
)


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    budget: Budget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
    with_resampling_study: bool = False,
    with_voting_study: bool = True,
) -> DataFrame:
    """Profile, clean, split, choose an encoding, compare four models, and score the winner once on test.

    Writes 'profiles', the comparisons, the models and the winner's 'test' reports. Every choice is made on
    validation before a test row is scored.
    """
    out = resolve_output_folder(spark, out_dir)
    boosted, *others = (candidate.sized(budget, seed) for candidate in CANDIDATES)

    def choose_encoding() -> tuple[EncodingChoice, Dataset]:
        widest = Dataset.build(
            split_with_row_features(_clean_and_report(data_dir, out / "profiles")),
            WIDEST_SCHEME,
        )
        choice = EncodingChoice.make(boosted, widest)
        choice.report(out)
        return choice, widest.with_scheme(choice.scheme)

    (choice, dataset), _ = run_concurrently(
        spark, choose_encoding, lambda: _write_profiles(data_dir, out / "profiles")
    )
    if choice.scheme in choice.models:
        models = [choice.models[choice.scheme], *train_candidates(others, dataset)]
    else:
        models = train_candidates([boosted, *others], dataset)

    winner = select_best_model(models)
    predictions, test_metrics = _evaluate_on_test(winner, dataset, out / TEST)
    finished = [
        model.with_metadata(test=test_metrics) if model is winner else model
        for model in models
    ]
    stages = [lambda: promote_best(finished, out)]
    if with_resampling_study:
        stages.append(lambda: compare_resampling(boosted, dataset, out))
    if with_voting_study:
        stages.append(lambda: _write_voting_study(models, dataset, out))
    run_concurrently(spark, *stages)

    constants = {
        "model": winner.name,
        **choice.decisions,
        "threshold": winner.decision_threshold,
    }
    described = [lit(value).alias(name) for name, value in constants.items()]
    return predictions.select("row_id", LABEL, *described, "probability", "predicted")


def _clean_and_report(data_dir: str, out: Folder) -> DataFrame:
    """The clean rows. They, the audit and the outlier report come from one screening of each file."""

    def screen(source: str) -> DataFrame:
        return materialize(
            cleaning.deduplicate_and_validate(read_table(out.spark, data_dir, source))
        )

    def clean(source: str) -> DataFrame:
        kept = cleaning.select_valid_rows(screened[source], MODEL_INPUTS)
        return cleaning.impute_missing_values(kept, cleaning.fit_medians(kept))

    screened = dict(zip(BOTH_FILES, map_concurrently(out.spark, screen, BOTH_FILES)))
    rows = union_per_source(out.spark, clean)
    out.write_report(
        "clean_audit",
        union_per_source(out.spark, lambda source: cleaning.audit(screened[source])),
    )
    out.write_report(
        "amount_outliers", report_outliers(rows.where(col("source") == TRAIN_FILE))
    )
    return rows


def _write_profiles(data_dir: str, out: Folder) -> None:
    def write(profile: Callable[[SparkSession, str], DataFrame]) -> None:
        out.write_report(profile.__name__, profile(out.spark, data_dir), one_file=False)

    map_concurrently(out.spark, write, _PROFILES)


def _write_voting_study(
    models: list[FraudModel], dataset: Dataset, out: Folder
) -> None:
    trees = [model for model in models if model.name in TREE_MODELS]
    study = compare_votings(vote(trees, dataset.matrix(VALIDATION)), as_members(trees))
    out.write_report("voting", materialize(study).orderBy(desc("pr_auc")))


def _evaluate_on_test(
    model: FraudModel, dataset: Dataset, out: Folder
) -> tuple[DataFrame, dict[str, Any]]:
    """Write the test reports, and return the predictions and their metrics."""
    predicted = (
        (col("probability") >= model.decision_threshold).cast("int").alias("predicted")
    )
    scored = model.score(dataset.matrix(TEST)).select(
        "row_id", "split", LABEL, "probability", predicted
    )
    predictions = out.write_table("predictions", scored)

    ranking = Ranking.of(predictions, ["split"])
    metrics = materialize(ranking.at(model.decision_threshold))
    run_concurrently(
        out.spark,
        lambda: out.write_report("metrics", metrics),
        lambda: out.write_report(
            "classes", build_classification_report(metrics, ["split"])
        ),
        lambda: out.write_report(
            "confusion_matrix", predictions.groupBy(LABEL, "predicted").count()
        ),
        lambda: out.write_table("precision_recall_curve", ranking.curve()),
        lambda: out.write_report("top_features", model.ranked_features(TOP_FEATURES)),
    )
    return predictions, to_metrics_dict(metrics)
