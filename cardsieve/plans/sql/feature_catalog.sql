-- The matrix columns of each scheme.
WITH blocks AS (
    SELECT 1 AS block_no, 'numeric' AS block,
        ['count', 'count+freq', 'count+target', 'count+freq+target', 'target_only'] AS schemes,
        ['amt', 'amt_log', 'amt_is_round', 'age', 'distance_km', 'city_pop_log', 'hour', 'day', 'month',
         'dayofweek', 'is_weekend', 'is_night'] AS features
    UNION ALL SELECT 2, 'freq', ['count+freq', 'count+freq+target'],
        ['category_freq', 'gender_freq', 'state_freq', 'merchant_freq']
    UNION ALL SELECT 3, 'target', ['count+target', 'count+freq+target', 'target_only'],
        ['merchant_target', 'state_target', 'category_target']
    UNION ALL SELECT 4, 'one_hot', ['count', 'count+freq', 'count+target', 'count+freq+target'],
        list(column_name || '_' || level ORDER BY place) FROM train_levels),
listed AS (
    SELECT scheme, block_no, block, unnest(features) AS feature, generate_subscripts(features, 1) AS place
    FROM (SELECT *, unnest(schemes) AS scheme FROM blocks))
SELECT scheme, (row_number() OVER (PARTITION BY scheme ORDER BY block_no, place) - 1)::INT AS slot, block, feature
FROM listed
