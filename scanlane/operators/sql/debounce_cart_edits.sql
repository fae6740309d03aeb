-- Bursts of cart edits per trip key: an edit more than 600 ms after the previous one starts a new burst.
WITH edits AS (
  SELECT DISTINCT request_id, ts, upper(rtrim(path_param, ' ')) AS session_key
  FROM api_requests WHERE route = 'PUT /api/sessions/:id/items' AND path_param IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY session_key ORDER BY ts, request_id) <= INTERVAL 600 MILLISECOND
                 THEN 0 ELSE 1 END AS starts
  FROM edits
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY session_key ORDER BY ts, request_id) AS burst FROM marked
)
SELECT session_key, MIN(ts) AS burst_start, MAX(ts) AS burst_end, CAST(COUNT(*) AS BIGINT) AS edits,
       arg_max(request_id, (ts, request_id)) AS last_request_id
FROM numbered GROUP BY session_key, burst
