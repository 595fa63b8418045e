-- The ids in the sources that no parent row has.
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'ledger', 'account_id', account_id FROM ledger ANTI JOIN bank_accounts USING (account_id)
    UNION ALL SELECT 'ledger', 'location_id', location_id FROM ledger ANTI JOIN bank_locations USING (location_id)
    UNION ALL SELECT 'bank_accounts', 'customer_id', customer_id
              FROM bank_accounts ANTI JOIN bank_customers USING (customer_id)
    UNION ALL SELECT 'bank_accounts', 'currency_id', currency_id
              FROM bank_accounts ANTI JOIN currencies USING (currency_id)
    UNION ALL SELECT 'bank_accounts', 'employee_id', employee_id
              FROM bank_accounts ANTI JOIN bank_employees USING (employee_id)
    UNION ALL SELECT 'bank_customers', 'city_id', city_id FROM bank_customers ANTI JOIN cities USING (city_id)
    UNION ALL SELECT 'bank_employees', 'city_id', city_id FROM bank_employees ANTI JOIN cities USING (city_id)
    UNION ALL SELECT 'bank_locations', 'location_type_id', location_type_id
              FROM bank_locations ANTI JOIN location_types USING (location_type_id)
    UNION ALL SELECT 'order_lines', 'backorder_id', l.backorder_id
              FROM order_lines l ANTI JOIN order_lines p ON p.order_id = l.backorder_id
    UNION ALL SELECT 'order_lines', 'city_id', city_id FROM order_lines ANTI JOIN cities USING (city_id)
    UNION ALL SELECT 'order_lines', 'customer_id', customer_id
              FROM order_lines ANTI JOIN bank_customers USING (customer_id)
    UNION ALL SELECT 'order_lines', 'stock_item_id', stock_item_id
              FROM order_lines ANTI JOIN stock_item_versions USING (stock_item_id)
    UNION ALL SELECT 'order_lines', 'salesperson_id', salesperson_id
              FROM order_lines ANTI JOIN people ON person_id = salesperson_id
    UNION ALL SELECT 'order_lines', 'picker_id', picker_id FROM order_lines ANTI JOIN people ON person_id = picker_id
    UNION ALL SELECT 'salaries', 'person_id', person_id FROM salaries ANTI JOIN people USING (person_id)
) orphans (table_name, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
