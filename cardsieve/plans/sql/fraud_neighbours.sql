-- The five nearest other frauds of each training fraud, by brute force.
WITH frauds AS (
    SELECT row_id, [category_slot, gender_slot, state_slot, merchant_slot] AS slots,
        [amt, amt_log, amt_is_round, age, distance_km, city_pop_log, hour, day, month, dayofweek, is_weekend,
         is_night, category_freq, gender_freq, state_freq, merchant_freq] AS point
    FROM build_dataset WHERE split = 'train' AND is_fraud = 1),
pairs AS (
    SELECT a.row_id, b.row_id AS neighbour_row_id,
        sqrt(list_distance(a.point, b.point) ** 2 + 2 * (4 - len(list_intersect(a.slots, b.slots)))) AS distance
    FROM frauds a JOIN frauds b ON a.row_id <> b.row_id)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY round(distance, 9), neighbour_row_id)::INT
    AS neighbour_rank, neighbour_row_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
