-- Per recorded order and mode: fills, final cumulative quantity, worst lag and completion.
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
), p AS (
  SELECT *,
    sum(exec_qty) OVER (PARTITION BY order_id, mode ORDER BY log_seq, fill_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_qty,
    CASE WHEN action = 'final_cross' THEN order_qty
         ELSE CAST(least(step, horizon) AS DOUBLE) * (order_qty / CAST(horizon AS DOUBLE)) END AS target_qty,
    row_number() OVER (PARTITION BY order_id, mode ORDER BY log_seq DESC, fill_id DESC) AS from_end
  FROM f
)
SELECT order_id, mode,
  count(*) AS n_fills,
  max(cum_qty) FILTER (WHERE from_end = 1) AS final_cum_qty,
  max(target_qty - cum_qty) AS max_behind,
  coalesce(abs(any_value(order_qty) - max(cum_qty) FILTER (WHERE from_end = 1)) <= 1e-8, false) AS complete
FROM p GROUP BY order_id, mode
