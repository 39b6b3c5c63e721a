-- The reason codes of every scored transaction.
WITH found AS (
    SELECT trans_num, probability, [code FOR code IN [
        if(hour(trans_date_trans_time) NOT BETWEEN 4 AND 21, 'night', NULL),
        if(isfinite(amt) AND amt > 500, 'high_amount', NULL),
        CASE WHEN isfinite(lat + long + merch_lat + merch_long)
            AND abs(lat) <= 90 AND abs(merch_lat) <= 90 AND abs(long) <= 180 AND abs(merch_long) <= 180 THEN if(
            2 * 6371 * asin(least(1, sqrt(sin(radians(merch_lat - lat) / 2) ** 2
                + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ** 2))) > 500,
            'far_from_merchant', NULL) END,
        if(isfinite(amt) AND amt = floor(amt) AND amt >= 100, 'round_amount', NULL),
        if((trans_date_trans_time::DATE - dob) / 365.25 < 25, 'under_25', NULL),
        if(category IN ('shopping_net', 'misc_net', 'grocery_pos'), 'risky_category', NULL)
    ] IF code IS NOT NULL] AS codes
    FROM first_deliveries JOIN served_scores USING (trans_num)),
listed AS (SELECT * REPLACE (if(len(codes) = 0, ['no_single_factor'], codes) AS codes) FROM found)
SELECT trans_num, probability,
    array_to_string(if(probability < 0.2, ['nothing_unusual', codes[1]], codes), ',') AS reasons
FROM listed
