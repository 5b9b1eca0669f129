-- One row per ticket: summed item quantities, hour of its latest order time, store and store flags.
WITH valid AS (
  SELECT *, CAST(try_strptime(order_timestamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS TIMESTAMP) AS order_time
  FROM transactions
  WHERE regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
    AND try_strptime(order_timestamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) IS NOT NULL
    AND item_name IS NOT NULL AND item_count >= 1
), t AS (
  SELECT ticket_id,
    CAST(coalesce(sum(item_count) FILTER (WHERE item_name = 'wrap'), 0) AS BIGINT) AS wrap,
    CAST(coalesce(sum(item_count) FILTER (WHERE item_name = 'soup'), 0) AS BIGINT) AS soup,
    CAST(coalesce(sum(item_count) FILTER (WHERE item_name = 'noodles'), 0) AS BIGINT) AS noodles,
    CAST(coalesce(sum(item_count) FILTER (WHERE item_name = 'juice'), 0) AS BIGINT) AS juice,
    CAST(hour(max(order_time)) AS INTEGER) AS hour,
    arg_max(location, (order_time, -location)) FILTER (WHERE location IS NOT NULL) AS location
  FROM valid GROUP BY ticket_id
)
SELECT ticket_id, wrap, soup, noodles, juice, hour, location,
  coalesce(CAST(location = 1 AS INTEGER), 0) AS store_1, coalesce(CAST(location = 2 AS INTEGER), 0) AS store_2,
  coalesce(CAST(location = 3 AS INTEGER), 0) AS store_3, coalesce(CAST(location = 4 AS INTEGER), 0) AS store_4,
  coalesce(CAST(location = 5 AS INTEGER), 0) AS store_5, coalesce(CAST(location = 6 AS INTEGER), 0) AS store_6,
  coalesce(CAST(location = 7 AS INTEGER), 0) AS store_7, coalesce(CAST(location = 8 AS INTEGER), 0) AS store_8,
  coalesce(CAST(location = 9 AS INTEGER), 0) AS store_9
FROM t
