-- Fifty equal bins of age per class, counted in whole days.
WITH ranges AS (
    SELECT is_fraud, count(*) AS total, if(min(age_days) = max(age_days), 182.625, 0) AS pad,
        min(age_days) - pad AS low, max(age_days) + pad - low AS span
    FROM labelled_rows WHERE age_days IS NOT NULL GROUP BY is_fraud),
bins AS (SELECT *, unnest(range(50))::INT AS bin FROM ranges),
counted AS (
    SELECT *, (SELECT count(*) FROM labelled_rows p
               WHERE p.is_fraud = b.is_fraud AND 50 * (age_days - low) >= bin * span
                   AND (50 * (age_days - low) < (bin + 1) * span OR bin = 49)) AS n_rows
    FROM bins b)
SELECT is_fraud, bin, (low + bin * span / 50) / 365.25 AS bin_low, (low + (bin + 1) * span / 50) / 365.25 AS bin_high,
    n_rows, n_rows / (total * span / 50 / 365.25) AS density
FROM counted
