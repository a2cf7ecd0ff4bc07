-- uses: user_sessions
SELECT user_id, session_start, session_end, interactions FROM user_sessions
