-- Mean features per category and class.
SELECT category, is_fraud, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY category) AS share_of_category,
    count(DISTINCT cc_num) AS n_cards, avg(is_night) AS night_share, avg(card_is_new) AS quiet_card_share,
    avg(amt) AS mean_amt, avg(distance_km) AS mean_distance_km, avg(card_txn_24h) AS mean_card_txn_24h,
    avg(card_amt_ratio) AS mean_card_amt_ratio, avg(card_dist_from_home_km) AS mean_card_dist_from_home_km
FROM all_features GROUP BY category, is_fraud
