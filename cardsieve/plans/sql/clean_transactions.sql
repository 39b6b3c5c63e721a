-- The kept rows, with their gaps filled.
SELECT * EXCLUDE (verdict) REPLACE (
    coalesce(zip, median(zip::DOUBLE) OVER (PARTITION BY source)) AS zip,
    coalesce(city_pop, median(city_pop::DOUBLE) OVER (PARTITION BY source)) AS city_pop,
    coalesce(unix_time, median(unix_time::DOUBLE) OVER (PARTITION BY source)) AS unix_time,
    coalesce(merchant, 'Unknown') AS merchant, coalesce(category, 'Unknown') AS category,
    coalesce("first", 'Unknown') AS "first", coalesce("last", 'Unknown') AS "last",
    coalesce(gender, 'Unknown') AS gender, coalesce(street, 'Unknown') AS street,
    coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state, coalesce(job, 'Unknown') AS job)
FROM judged_rows WHERE verdict = 'kept'
