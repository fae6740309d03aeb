-- Trips whose owner exists, with the owner's name and phone.
SELECT s.id, s.user_id, s.status, s.started_at, s.ended_at, a.full_name, a.phone
FROM shop_sessions s JOIN accounts a ON a.id = s.user_id
