-- A paired t-test of each config against the untuned one.
WITH differences AS (
    SELECT a.config, round(a.pr_auc - b.pr_auc, 12) AS d
    FROM fold_areas a JOIN fold_areas b USING (fold) WHERE a.config <> 'untuned' AND b.config = 'untuned')
SELECT config, count(*)::INT AS n_folds, avg(d) AS mean_difference, stddev_samp(d) AS std_difference,
    std_difference / sqrt(n_folds) AS standard_error,
    coalesce(mean_difference / nullif(standard_error, 0), 0) AS t_stat, (count(*) FILTER (d > 0))::INT AS folds_won,
    abs(t_stat) >= 2.776 AS significant, significant AND mean_difference > 0 AS helps
FROM differences GROUP BY config
