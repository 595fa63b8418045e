-- Each account's tenth by balance within its currency.
WITH balances AS (
    SELECT account_id, currency_id, coalesce(sum(amount), 0)::DECIMAL(28,2) AS balance
    FROM bank_accounts LEFT JOIN (${usable_transactions}) USING (account_id) GROUP BY ALL
)
SELECT *, ntile(10) OVER (PARTITION BY currency_id ORDER BY balance, account_id)::INTEGER AS decile FROM balances
