-- Quartiles and whiskers of the amount per class.
WITH boxed AS (
    SELECT is_fraud, amt, quantile_cont(amt, 0.25) OVER own AS q1, median(amt) OVER own AS median_amt,
        quantile_cont(amt, 0.75) OVER own AS q3,
        amt BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6 AS inside
    FROM labelled_rows WHERE isfinite(amt) WINDOW own AS (PARTITION BY is_fraud))
SELECT is_fraud, q1, median_amt, q3, least(min(amt) FILTER (inside), q1) AS whisker_low,
    greatest(max(amt) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_beyond
FROM boxed GROUP BY is_fraud, q1, median_amt, q3
