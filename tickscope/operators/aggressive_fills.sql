-- Recorded crossing fills (including final crosses) with time and urgency.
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
)
SELECT fill_id, order_id, mode, log_seq, ts, action, exec_qty, exec_px, urgency FROM f WHERE action IN ('cross', 'final_cross')
