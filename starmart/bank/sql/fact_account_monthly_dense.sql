-- The snapshot with idle months filled in.
SELECT m.account_id, m.date_key, current_balance,
       if(s.date_key = m.date_key, COLUMNS('^(in|out)flow_.*'), 0) AS "\0",
       s.date_key < m.date_key AS is_idle
FROM (${account_months}) m
ASOF JOIN (${account_monthly_snapshot}) s ON s.account_id = m.account_id AND s.date_key <= m.date_key
