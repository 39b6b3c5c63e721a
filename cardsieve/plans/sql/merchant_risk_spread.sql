-- Spread of the merchants' fraud rates.
SELECT count(*) AS n_merchants, count(*) FILTER (rate = 0) AS n_without_fraud,
    min(rate) AS min_rate, max(rate) AS max_rate, stddev_samp(rate) AS std_rate
FROM (SELECT avg(is_fraud) AS rate FROM labelled_rows WHERE merchant IS NOT NULL GROUP BY merchant)
