-- Request records without a fault.
SELECT p.* FROM parse_requests p JOIN validate_requests USING (request_id, record_no) WHERE valid
