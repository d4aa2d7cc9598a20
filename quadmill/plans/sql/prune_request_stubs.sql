-- Request links of request cases: dropped when the request was converted (after the cut-off).
SELECT
    'AD-' || CAST(request_id AS VARCHAR) AS case_identifier,
    request_id,
    NOT coalesce(requested_at > TIMESTAMP '2000-01-01 00:00:00', false) AS kept
FROM requests
