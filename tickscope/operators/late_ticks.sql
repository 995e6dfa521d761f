-- Per feed, symbol and UTC session: rows, rows more than one minute late, and the largest arrival lag.
SELECT 'quotes' AS feed, coalesce(symbol, nullif(regexp_extract(source_file, '_\d{4}-\d{2}-\d{2}_([^/]+)\.\d+\.csv(\.gz)?$', 1), '')) AS symbol, CAST(make_timestamp(timestamp) AS DATE) AS session,
  count(*) AS n_rows,
  count(*) FILTER (WHERE local_timestamp - timestamp > 60000000) AS n_late,
  max(local_timestamp - timestamp) AS max_lag_us_seen
FROM quote_ticks GROUP BY 1, 2, 3
UNION ALL
SELECT 'trades' AS feed, coalesce(symbol, nullif(regexp_extract(source_file, '_\d{4}-\d{2}-\d{2}_([^/]+)\.\d+\.csv(\.gz)?$', 1), '')) AS symbol, CAST(make_timestamp(timestamp) AS DATE) AS session,
  count(*) AS n_rows,
  count(*) FILTER (WHERE local_timestamp - timestamp > 60000000) AS n_late,
  max(local_timestamp - timestamp) AS max_lag_us_seen
FROM trade_ticks GROUP BY 1, 2, 3
