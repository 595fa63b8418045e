-- The ledger's accounts, keyed by the batch that first shows them and then by id.
WITH seen AS (
    SELECT account_id,
           CASE WHEN min(posted_at) <= TIMESTAMP '2023-01-01' THEN 1
                WHEN min(posted_at) <= TIMESTAMP '2024-01-01' THEN 2 ELSE 3 END AS added_in_batch
    FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT row_number() OVER (ORDER BY added_in_batch, s.account_id) AS account_key, s.account_id,
       account_number, allowed_overdraft, a.account_id IS NULL AS is_inferred, added_in_batch
FROM seen s LEFT JOIN bank_accounts a ON a.account_id = s.account_id
