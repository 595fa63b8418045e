-- Repeated and null keys in the sources.
WITH keys AS (
    SELECT 'ledger' AS table_name, transaction_id::VARCHAR AS key_text FROM ledger
    UNION ALL
    SELECT 'stock_item_versions', stock_item_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')
    FROM stock_item_versions
    UNION ALL SELECT 'salaries', person_id || '|' || year || '|' || month FROM salaries
    UNION ALL SELECT 'bank_accounts', account_number FROM bank_accounts
)
SELECT table_name, if(key_text IS NULL, 'null_key', 'repeated') AS problem, key_text, count(*) AS row_count
FROM keys GROUP BY ALL HAVING count(*) > 1 OR key_text IS NULL
