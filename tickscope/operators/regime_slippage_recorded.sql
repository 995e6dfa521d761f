-- Recorded cost by urgency regime: per recorded log (within its order's horizon, in log
-- order) and regime from the log's own 0.2 and 0.8 urgency quantiles ('unknown' where the
-- step's urgency is NULL), the steps, crosses, executed quantity and fill-weighted slippage.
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
),
t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, mode ORDER BY log_seq, fill_id) AS rn FROM f)
  WHERE rn <= horizon
),
q AS (
  SELECT order_id, mode, quantile_cont(urgency, 0.2) AS u_low, quantile_cont(urgency, 0.8) AS u_high
  FROM t GROUP BY order_id, mode
),
r AS (
  SELECT t.*,
    CASE WHEN t.urgency IS NULL THEN 'unknown' WHEN t.urgency >= q.u_high THEN 'high'
         WHEN t.urgency <= q.u_low THEN 'low' ELSE 'normal' END AS regime
  FROM t JOIN q USING (order_id, mode)
)
SELECT order_id, mode, regime,
  count(*) AS n_steps,
  count(*) FILTER (WHERE action = 'cross') AS n_cross,
  sum(exec_qty) AS exec_qty_sum,
  sum(CASE WHEN exec_qty > 0 THEN exec_qty * (exec_px - mid) END) / nullif(sum(exec_qty), 0) AS slippage
FROM r
GROUP BY order_id, mode, regime
