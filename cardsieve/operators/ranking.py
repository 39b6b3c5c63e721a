"""Exact ranking metrics and decision thresholds, for any number of groups of scores at once.

Average precision is computed as a step-wise sum. MLlib's `areaUnderPR` interpolates, so its result differs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    log,
    log1p,
    max_by,
    rint,
    signum,
    struct,
    try_divide,
    when,
)

from cardsieve.functions.numeric import (
    is_probability,
    ratio_or_zero,
    sum_or_zero,
    has_variation,
)
from cardsieve.names import LABEL
from cardsieve.operators.groups import broadcast_or_salted_join
from cardsieve.operators.ordering import add_running_totals
from cardsieve.sources.scratch import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = (
    "pr_auc",
    "roc_auc",
    "threshold",
    "precision",
    "recall",
    "f1",
    *CONFUSION_COLUMNS,
)

BINS_PER_LOG_ODDS = 128
PR_AUC_TOLERANCE = 0.01
ROC_AUC_TOLERANCE = 0.002


def is_valid_score() -> Column:
    return col(LABEL).isin(0, 1) & is_probability(col("probability"))


def select_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return deduplicated logged scores that have a valid label and probability."""
    return scores_df.where(is_valid_score()).distinct()


class Ranking:
    """Class counts by score for each group. Scores at or above a threshold are predicted positive.

    Rows are first aggregated by distinct score, so every metric treats tied scores as a single point.
    """

    def __init__(self, counts: DataFrame, by: Sequence[str]):
        """`counts` must have the group columns, `score`, `frauds` and `legit`. Duplicate scores are allowed."""
        self.by = list(by)
        score_groups = counts.where(col("score").isNotNull()).groupBy(*by, "score")
        self._counts = materialize(
            score_groups.agg(
                F.sum("frauds").alias("frauds"), F.sum("legit").alias("legit")
            )
        )

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], score_col: str = "probability"
    ) -> Ranking:
        """Build a curve from labelled rows, ignoring null scores."""
        label = col(LABEL)
        return cls(
            df.select(
                *by,
                col(score_col).alias("score"),
                label.alias("frauds"),
                (1 - label).alias("legit"),
            ),
            by,
        )

    @cached_property
    def _points(self) -> DataFrame:
        totals_df = add_running_totals(
            self._counts, self.by, [-col("score")], ["frauds", "legit"]
        )
        return totals_df.withColumnsRenamed(
            {"score": "threshold", "running_frauds": "tp", "running_legit": "fp"}
        )

    def curve(self) -> DataFrame:
        """Return the precision-recall curve, with one point per distinct score."""
        recall = try_divide("tp", "total_frauds")
        return self._points.select(
            *self.by,
            "threshold",
            "tp",
            "fp",
            _precision().alias("precision"),
            recall.alias("recall"),
        )

    def areas(self) -> DataFrame:
        """Return n_rows, n_fraud, pr_auc, roc_auc and lift. The last three are null if a class is missing."""
        return self._points.groupBy(*self.by).agg(*_auc_aggregates())

    def at_best_f1(self) -> DataFrame:
        """Return the AUCs and the metrics at the threshold that maximizes F1. Ties go to the lowest threshold."""
        f1 = 2 * col("tp") / (col("tp") + col("fp") + col("total_frauds"))
        best = max_by(struct("threshold", "tp", "fp"), struct(f1, -col("threshold")))
        best_df = self._points.groupBy(*self.by).agg(
            *_auc_aggregates(), when(_has_both_classes(), best).alias("best")
        )
        return self._with_outcome(best_df.select("*", "best.*"))

    def at(self, threshold: float | DataFrame) -> DataFrame:
        """Return the AUCs and the classification metrics at a given threshold.

        Pass a DataFrame for a per-group `threshold`. Its extra columns are kept, and groups not in it are dropped.
        """
        points = self._points.withColumnRenamed("threshold", "score")
        if isinstance(threshold, DataFrame):
            points = broadcast_or_salted_join(
                points, threshold, self.by, spread=["score"]
            )
            extra_cols = threshold.drop(*self.by, "threshold").columns
        else:
            points = points.withColumn("threshold", lit(threshold))
            extra_cols = []
        is_flagged = col("score") >= col("threshold")
        metrics_df = points.groupBy(*self.by, "threshold", *extra_cols).agg(
            *_auc_aggregates(),
            sum_or_zero(when(is_flagged, col("frauds"))).alias("tp"),
            sum_or_zero(when(is_flagged, col("legit"))).alias("fp"),
        )
        return self._with_outcome(metrics_df, *extra_cols)

    def at_recall_floors(self, percents: Sequence[int]) -> DataFrame:
        """Return the highest threshold that meets each minimum recall percentage."""
        tp = col("tp")
        n_flagged = col("tp") + col("fp")
        scaled_min_tp = col("min_recall_percent") * col("total_frauds")
        crosses_min_recall = (100 * tp >= scaled_min_tp) & (
            100 * (tp - col("frauds")) < scaled_min_tp
        )
        candidates = self._points.where("frauds > 0").withColumn(
            "min_recall_percent", explode(lit(list(percents)))
        )
        return candidates.where(crosses_min_recall).select(
            *self.by,
            "min_recall_percent",
            "threshold",
            "tp",
            n_flagged.alias("flagged"),
            (tp / col("total_frauds")).alias("recall"),
            _precision().alias("precision"),
            (n_flagged / (col("total_frauds") + col("total_legit"))).alias(
                "alert_rate"
            ),
        )

    def _with_outcome(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Derive the rest of the confusion matrix, plus precision, recall and F1, from tp and fp."""
        tp = col("tp")
        fp = col("fp")
        n_fraud = col("n_fraud")
        metrics = compute_class_metrics(correct=tp, predicted=tp + fp, support=n_fraud)
        return df.withColumns(
            {
                **{
                    name: when(tp.isNotNull(), metric)
                    for name, metric in metrics.items()
                },
                "fn": n_fraud - tp,
                "tn": col("n_rows") - n_fraud - fp,
                "flagged": tp + fp,
            }
        ).select(
            *self.by, "n_rows", "n_fraud", *METRICS, "flagged", "lift", *extra_cols
        )


def compute_class_metrics(
    correct: Column, predicted: Column, support: Column
) -> dict[str, Column]:
    """Return precision, recall and F1 for one class, using 0 when a denominator is zero."""
    return {
        "precision": ratio_or_zero(correct, predicted),
        "recall": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, predicted + support),
    }


def build_classification_report(
    confusion_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Expand each confusion matrix into four rows: one per class, the macro average and the weighted average."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    n_fraud = tp + fn
    n_legit = tn + fp
    n_rows = tp + fp + fn + tn
    fraud = compute_class_metrics(tp, tp + fp, n_fraud)
    legit = compute_class_metrics(tn, tn + fn, n_legit)

    def build_row(name: str, fraud_weight: Column, support: Column) -> Column:
        metrics = [
            (fraud_weight * fraud[metric] + (1 - fraud_weight) * legit[metric]).alias(
                metric
            )
            for metric in fraud
        ]
        return struct(lit(name).alias("report_row"), *metrics, support.alias("support"))

    report_rows = array(
        build_row("legit", lit(0.0), n_legit),
        build_row("fraud", lit(1.0), n_fraud),
        build_row("macro_avg", lit(0.5), n_rows),
        build_row("weighted_avg", n_fraud / n_rows, n_rows),
    )
    return confusion_df.select(
        *by, inline(report_rows), ((tp + tn) / n_rows).alias("accuracy")
    )


def estimate_auc(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate pr_auc and roc_auc from a probability histogram, within `PR_AUC_TOLERANCE` and `ROC_AUC_TOLERANCE`.

    Bins have equal width in log-odds, so they are finest near 0 and 1 where scores cluster, and the range of
    a double limits them to about 100,000. Only the order within a bin is lost, which bounds the error.
    Groups whose error bound exceeds a tolerance fall back to exact evaluation.
    """
    probability = col("probability")
    log_odds = log(probability) - log1p(-probability)
    endpoint_bin = signum(probability - 0.5) * float("inf")
    bins = scores_df.groupBy(
        *by, coalesce(rint(log_odds * BINS_PER_LOG_ODDS), endpoint_bin).alias("bin")
    ).agg(
        F.sum(LABEL).alias("frauds"),
        F.sum(1 - col(LABEL)).alias("legit"),
        has_variation(probability).alias("mixed"),
    )
    running_window = Window.partitionBy(*by).orderBy(desc("bin"))
    points = bins.withColumns(
        {
            "tp": F.sum("frauds").over(running_window),
            "fp": F.sum("legit").over(running_window),
        }
    )
    estimates = materialize(
        points.groupBy(*by).agg(
            *_auc_aggregates(), _exceeds_tolerance().alias("too_coarse")
        )
    )

    accepted_df = estimates.where("not too_coarse").drop("too_coarse")
    fallback_df = estimates.where("too_coarse")
    if fallback_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        Ranking.of(scores_df.join(fallback_df, list(by), "left_semi"), by).areas()
    )


def _precision() -> Column:
    return col("tp") / (col("tp") + col("fp"))


def _has_both_classes() -> Column:
    return (F.sum("frauds") > 0) & (F.sum("legit") > 0)


def _auc_aggregates() -> list[Column]:
    """Build count, AUC and lift aggregates over a group's curve points. A tied fraud/legit pair counts as 0.5."""
    frauds, legit = col("frauds"), col("legit")
    n_fraud, n_legit = F.sum(frauds), F.sum(legit)
    pr_auc = when(
        _has_both_classes(), try_divide(F.sum(frauds * _precision()), n_fraud)
    )
    concordant_pairs = F.sum(legit * (col("tp") - frauds / 2))
    return [
        (n_fraud + n_legit).alias("n_rows"),
        n_fraud.alias("n_fraud"),
        pr_auc.alias("pr_auc"),
        try_divide(concordant_pairs, n_fraud.cast("double") * n_legit).alias("roc_auc"),
        try_divide(pr_auc * (n_fraud + n_legit), n_fraud).alias("lift"),
    ]


def _exceeds_tolerance() -> Column:
    """Build an aggregate that checks whether the worst-case binning error exceeds either AUC tolerance."""
    frauds, legit, tp, fp = (
        col(name).cast("double") for name in ("frauds", "legit", "tp", "fp")
    )
    is_ambiguous = col("mixed") & (frauds > 0)
    max_precision = tp / (tp + fp - legit)
    min_precision = (tp - frauds + 1) / (tp - frauds + 1 + fp)
    precision_error_bound = sum_or_zero(
        when(is_ambiguous, frauds * (max_precision - min_precision))
    )
    pair_error_bound = sum_or_zero(when(is_ambiguous, frauds * legit / 2))
    return (precision_error_bound > PR_AUC_TOLERANCE * F.sum(frauds)) | (
        pair_error_bound > ROC_AUC_TOLERANCE * F.sum(frauds) * F.sum(legit)
    )
