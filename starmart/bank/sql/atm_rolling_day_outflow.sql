-- Each withdrawal with the account's withdrawals over the 24 hours up to it.
SELECT transaction_id, account_id, transaction_date, amount,
       count(*) OVER last_day AS window_count, sum(amount) OVER last_day::DECIMAL(28,2) AS window_amount
FROM (${usable_transactions}) WHERE is_atm AND amount < 0
WINDOW last_day AS (
    PARTITION BY account_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW
)
