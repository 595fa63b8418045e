-- Pay recomputed at the standard rates.
WITH pay AS (SELECT *, round(gross_amount::DECIMAL(38,2) * 0.9, 2) AS net, round(net * 0.8, 2) AS regular FROM salaries)
SELECT salary_id, person_id, month, year, gross_amount,
       net::DECIMAL(18,2) AS net_amount, regular::DECIMAL(18,2) AS regular_work_amount,
       if(month % 2 = 1, net - regular, 0)::DECIMAL(18,2) AS bonus_amount,
       if(month % 2 = 0, net - regular, 0)::DECIMAL(18,2) AS overtime_amount
FROM pay
