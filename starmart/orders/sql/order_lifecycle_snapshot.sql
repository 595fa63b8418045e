-- Each order from entry through picking to its last change.
WITH revisions AS (
    SELECT order_id, last_modified_when AS modified, count(picker_id) = count(*) AS is_picked,
           min(picker_id) AS picker, coalesce(sum(line_value), 0) AS amount
    FROM (${identified_order_lines}) GROUP BY ALL
)
SELECT order_id, min(modified) AS entered_when, min(modified) FILTER (is_picked) AS picked_when,
       max(modified) AS last_modified_when, count(*) AS revision_count,
       first(picker ORDER BY modified) FILTER (is_picked) AS picker_id,
       (epoch_us(picked_when) - epoch_us(entered_when)) // 1000000 AS seconds_to_pick,
       first(amount ORDER BY modified) AS first_amount, last(amount ORDER BY modified) AS final_amount
FROM revisions GROUP BY order_id
