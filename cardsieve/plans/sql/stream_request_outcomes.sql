-- Requests and records per day, endpoint and outcome.
WITH judged AS (
    SELECT request_id, count(*) FILTER (record_no >= 0) AS records, count(*) FILTER (valid) AS good,
        CASE WHEN records = 0 THEN 'unreadable' WHEN good < records THEN 'invalid' ELSE 'ok' END AS outcome
    FROM validate_requests GROUP BY request_id)
SELECT received_at::DATE AS received_date, endpoint, outcome, count(*) AS n_requests,
    sum(records)::BIGINT AS n_records, sum(good)::BIGINT AS n_valid_records
FROM judged JOIN api_requests USING (request_id) GROUP BY ALL
