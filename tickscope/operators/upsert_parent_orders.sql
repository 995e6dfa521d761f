-- Current parent orders: per order_id the row with the highest revision, then the latest updated_at.
SELECT order_id, revision, symbol, session, side, start_ts, order_qty, horizon, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, updated_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM parent_orders)
)
WHERE rn = 1
