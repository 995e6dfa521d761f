-- Trades table: distinct raw trade rows with their symbol and UTC session, qty, and a
-- side sign of 1 for exactly 'buy', -1 for exactly 'sell', otherwise NULL.
SELECT
  coalesce(symbol, nullif(regexp_extract(source_file, '_\d{4}-\d{2}-\d{2}_([^/]+)\.\d+\.csv(\.gz)?$', 1), '')) AS symbol,
  CAST(make_timestamp(timestamp) AS DATE) AS session,
  timestamp, local_timestamp, exchange, source_file, id, side, price,
  amount AS qty,
  CAST(CASE WHEN side = 'buy' THEN 1 WHEN side = 'sell' THEN -1 END AS INTEGER) AS side_sign
FROM (SELECT DISTINCT * FROM trade_ticks)
