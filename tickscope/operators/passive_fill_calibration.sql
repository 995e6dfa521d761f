-- Passive fill calibration of recorded logs: per mode and 0.1-wide bucket of predicted
-- passive fill probability, the passive decisions, how many filled, the realised fill
-- rate, the mean prediction and their gap.
WITH d AS (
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
g AS (
  SELECT mode, CAST(floor(p_fill_passive / CAST(0.1 AS DOUBLE)) AS INTEGER) AS bucket,
    count(*) AS n_passive,
    count(*) FILTER (WHERE action = 'passive_fill') AS n_filled,
    avg(p_fill_passive) AS mean_p_fill
  FROM v
  WHERE action IN ('passive_fill', 'passive_no_fill') AND p_fill_passive IS NOT NULL
  GROUP BY 1, 2
)
SELECT mode, bucket, bucket * CAST(0.1 AS DOUBLE) AS p_lo, (bucket + 1) * CAST(0.1 AS DOUBLE) AS p_hi, n_passive, n_filled,
  n_filled / n_passive AS fill_rate, mean_p_fill, n_filled / n_passive - mean_p_fill AS calibration_gap
FROM g
