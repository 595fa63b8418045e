-- The calendar of every year with a transaction.
WITH years AS (SELECT DISTINCT year(transaction_date) AS y FROM ledger WHERE transaction_date IS NOT NULL)
SELECT * FROM (${calendar_of_years})
