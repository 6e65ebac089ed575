SELECT account_id, start_time, end_time, session_id
FROM live_sessions
WHERE feed = 'record' AND account_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY session_id = max(session_id) OVER (PARTITION BY account_id, start_time)
