-- The reason codes, each replaced by its sentence.
SELECT trans_num, probability, array_to_string([CASE code
    WHEN 'night' THEN 'It was made at night, between 22:00 and 04:00.'
    WHEN 'high_amount' THEN format('The amount of ${:.2f} is unusually high.', amt)
    WHEN 'far_from_merchant' THEN format('The merchant is {} km from home.', round(
        2 * 6371 * asin(least(1, sqrt(sin(radians(merch_lat - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ** 2))))::BIGINT)
    WHEN 'round_amount' THEN 'The amount is a round number of dollars.'
    WHEN 'under_25' THEN 'The cardholder is younger than 25.'
    WHEN 'risky_category' THEN 'Fraud is especially common in the category ' || category || '.'
    WHEN 'no_single_factor' THEN 'No single factor stands out.'
    WHEN 'nothing_unusual' THEN 'The score is low.'
    END FOR code IN string_split(reasons, ',')], ' ') AS explanation
FROM explain_scores JOIN first_deliveries USING (trans_num)
