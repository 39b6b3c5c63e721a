-- Pearson's r of seven columns with the label.
SELECT column_name, count(*) FILTER (isfinite(x)) AS n_pairs,
    nullif(corr(x, is_fraud) FILTER (isfinite(x)), 'NaN') AS correlation,
    row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name)::INT AS correlation_rank
FROM (SELECT is_fraud, unnest(['amt', 'lat', 'long', 'city_pop', 'merch_lat', 'merch_long', 'age']) AS column_name,
          unnest([amt, lat, long, city_pop, merch_lat, merch_long, age_days / 365.25]) AS x FROM labelled_rows)
GROUP BY column_name
