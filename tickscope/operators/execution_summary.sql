-- Per recorded order and mode: filled quantity, execution and mid VWAP, slippage and event counts.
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
), s AS (
  SELECT order_id, mode, any_value(order_qty) AS order_qty, any_value(horizon) AS horizon,
    sum(exec_qty) AS filled_qty,
    sum(exec_qty * coalesce(exec_px, 0)) / nullif(sum(exec_qty), 0) AS vwap_exec,
    sum(exec_qty * mid) / nullif(sum(exec_qty), 0) AS vwap_mid,
    count(*) FILTER (WHERE action IN ('cross', 'final_cross')) AS cross_events,
    count(*) FILTER (WHERE action = 'passive_fill') AS passive_fill_events,
    count(*) FILTER (WHERE action = 'passive_no_fill') AS passive_no_fill_events,
    count(*) FILTER (WHERE action = 'final_cross') AS final_cross_used
  FROM f GROUP BY order_id, mode
)
SELECT order_id, mode, order_qty, horizon, filled_qty, vwap_exec, vwap_mid, vwap_exec - vwap_mid AS slippage_vs_mid,
  cross_events, passive_fill_events, passive_no_fill_events, final_cross_used
FROM s
