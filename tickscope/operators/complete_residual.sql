-- For recorded logs ending more than 1e-8 short, the completion row crossing the rest at the last ask.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM parent_orders)
  ) WHERE rn = 1
),
d AS (
  SELECT DISTINCT fill_id, order_id, mode, step, log_seq, ts, action, exec_qty, exec_px,
                  mid, best_bid, best_ask, urgency, p_fill_passive
  FROM child_fills
),
v AS (
  SELECT * FROM d
  WHERE action IN ('cross', 'passive_fill', 'passive_no_fill', 'final_cross', 'done')
    AND exec_qty IS NOT NULL AND exec_qty >= 0
    AND NOT (exec_qty > 0 AND exec_px IS NULL)
    AND order_id IN (SELECT order_id FROM parent_orders)
),
f AS (
  SELECT v.*, cur.order_qty, cur.horizon FROM v LEFT JOIN cur USING (order_id)
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, mode ORDER BY log_seq DESC, fill_id DESC) AS from_end FROM f)
  WHERE from_end = 1
),
done AS (SELECT order_id, mode, sum(exec_qty) AS filled, any_value(order_qty) AS qty FROM f GROUP BY order_id, mode)
SELECT l.order_id, l.mode, l.step, CAST(l.log_seq + 1 AS INTEGER) AS log_seq, l.ts, 'final_cross' AS action,
  d.qty - d.filled AS exec_qty, l.best_ask AS exec_px, l.mid, l.best_bid, l.best_ask, l.urgency
FROM last l JOIN done d USING (order_id, mode)
WHERE d.qty - d.filled > 1e-8
