-- Sixty equal bins of the log amount per class.
WITH points AS (SELECT is_fraud, ln(1 + amt) AS x FROM labelled_rows WHERE isfinite(amt) AND amt > -1),
ranges AS (
    SELECT is_fraud, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, (max(x) + pad - low) / 60 AS width
    FROM points GROUP BY is_fraud),
bins AS (SELECT *, unnest(range(60))::INT AS bin FROM ranges)
SELECT is_fraud, bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high,
    (SELECT count(*) FROM points p
     WHERE p.is_fraud = b.is_fraud AND bin = if(pad > 0, 30, least(floor((x - low) / width), 59))) AS n_rows
FROM bins b
