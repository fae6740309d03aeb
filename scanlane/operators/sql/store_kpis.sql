-- One row of headline figures for 2026-11-30 (UTC).
SELECT
  (SELECT CAST(COUNT(*) AS BIGINT) FROM shop_sessions WHERE status IN ('active', 'paying')) AS active_sessions,
  (SELECT CAST(COALESCE(SUM(qty), 0) AS BIGINT) FROM cart_lines
     WHERE session_id IN (SELECT id FROM shop_sessions WHERE status IN ('active', 'paying'))) AS live_items,
  (SELECT CAST(COALESCE(SUM(qty * unit_price), 0) AS BIGINT) FROM cart_lines
     WHERE session_id IN (SELECT id FROM shop_sessions WHERE status IN ('active', 'paying'))) AS live_value,
  (SELECT CAST(COALESCE(SUM(total_amount), 0) AS BIGINT) FROM payments
     WHERE status = 'success' AND created_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00'
       AND created_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS today_revenue,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM payments
     WHERE status = 'success' AND created_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00'
       AND created_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS today_txns
