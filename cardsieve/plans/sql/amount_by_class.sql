-- Moments and quantiles of the amount per class.
SELECT is_fraud, count(*) AS n_rows, avg(amt) AS mean_amt, stddev_samp(amt) AS std_amt, min(amt) AS min_amt,
    quantile_cont(amt, 0.5) AS p50, quantile_cont(amt, 0.9) AS p90, quantile_cont(amt, 0.99) AS p99,
    max(amt) AS max_amt,
    mean_amt / nullif(max(if(is_fraud = 0, mean_amt, NULL)) OVER (), 0) AS mean_ratio,
    p50 / nullif(max(if(is_fraud = 0, p50, NULL)) OVER (), 0) AS median_ratio
FROM labelled_rows WHERE isfinite(amt) GROUP BY is_fraud
