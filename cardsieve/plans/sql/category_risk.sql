-- Categories ranked by fraud rate and by fraud count.
SELECT category, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud, n_fraud / n_rows AS fraud_rate,
    row_number() OVER (ORDER BY fraud_rate DESC, category)::INT AS rate_rank,
    row_number() OVER (ORDER BY n_fraud DESC, category)::INT AS count_rank,
    fraud_rate / min(nullif(fraud_rate, 0)) OVER () AS rate_to_lowest
FROM labelled_rows WHERE category IS NOT NULL GROUP BY category
