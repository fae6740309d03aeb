-- The 20 newest unresolved alerts.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, type, icon, title, detail, session_id, resolved, created_at
FROM alerts WHERE resolved = false
ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 20
