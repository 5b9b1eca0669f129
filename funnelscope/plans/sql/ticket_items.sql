-- One row per (ticket, item) of valid lines, counts summed, ticket columns kept.
WITH valid AS (
  SELECT *, CAST(try_strptime(order_timestamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS TIMESTAMP) AS order_time
  FROM transactions
  WHERE regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
    AND item_name IS NOT NULL AND item_count >= 1
)
SELECT ticket_id, item_name, CAST(sum(item_count) AS BIGINT) AS item_count, max(order_time) AS order_time,
       max(location) AS location, max(lat) AS lat, max(long) AS long
FROM valid WHERE order_time IS NOT NULL GROUP BY 1, 2
