-- The revisions that belong to each daily cutoff at 23:58:10, whose run starts at 00:03:10.987.
WITH revisions AS (
    SELECT order_id, count(*) AS lines, max(received_at) AS arrived,
           (last_modified_when + INTERVAL 109999999 MICROSECONDS)::DATE AS day
    FROM (${identified_order_lines}) GROUP BY order_id, last_modified_when
)
SELECT day + TIME '23:58:10' AS cutoff_time, count(*) AS revision_count, count(DISTINCT order_id) AS order_count,
       sum(lines)::BIGINT AS line_count, count(*) FILTER (arrived > day + 1 + TIME '00:03:10.987') AS missed_revisions
FROM revisions GROUP BY day
