-- Current parent orders the execution study cannot take, one row per failed rule.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM parent_orders)
  ) WHERE rn = 1
)
SELECT order_id, 'side' AS reason FROM cur WHERE side IS NULL OR upper(trim(side)) <> 'BUY'
UNION ALL
SELECT order_id, 'quantity' AS reason FROM cur WHERE order_qty IS NULL OR order_qty <= 0
UNION ALL
SELECT order_id, 'horizon' AS reason FROM cur WHERE horizon IS NULL OR horizon <= 0
