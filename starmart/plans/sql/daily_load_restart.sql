-- Each order as uninterrupted loads would have stored it, with the cutoff of the load that wrote it.
SELECT order_id, last_modified_when, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       make_date(2022 + lineage_key, 1, 1)::TIMESTAMP AS cutoff_time
FROM (${load_fact_order}) GROUP BY ALL
