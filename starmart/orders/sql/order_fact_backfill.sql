-- The orders whose latest revision was missed by the load at 00:05.
WITH revisions AS (
    SELECT order_id, last_modified_when AS modified, count(*) AS lines, coalesce(sum(line_value), 0) AS amount,
           max(received_at) > (last_modified_when - INTERVAL 1 MICROSECOND)::DATE + 1 + TIME '00:05:00' AS is_missed
    FROM (${identified_order_lines}) GROUP BY order_id, last_modified_when
),
stored AS (SELECT DISTINCT ON (order_id) * FROM revisions WHERE NOT is_missed ORDER BY order_id, modified DESC),
latest AS (SELECT DISTINCT ON (order_id) * FROM revisions ORDER BY order_id, modified DESC)
SELECT order_id, if(s.modified IS NULL, 'insert', 'replace') AS action,
       s.modified AS old_modified_when, l.modified AS new_modified_when,
       coalesce(s.lines, 0) AS old_lines, l.lines AS new_lines, l.amount - coalesce(s.amount, 0) AS amount_change
FROM latest l LEFT JOIN stored s USING (order_id) WHERE l.is_missed
