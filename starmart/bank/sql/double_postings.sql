-- The transactions that repeat a movement within a minute.
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id,
       account_id, transaction_date, amount, location_id
FROM (${usable_transactions}) WHERE amount <> 0
WINDOW alike AS (PARTITION BY account_id, amount, location_id ORDER BY transaction_date, transaction_id)
QUALIFY epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike) <= 60000000
