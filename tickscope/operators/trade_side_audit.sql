-- Per symbol and UTC session, distinct trades by side label; anything not exactly 'buy' is signed as a sell.
WITH d AS (SELECT DISTINCT * FROM trade_ticks)
SELECT
  coalesce(symbol, nullif(regexp_extract(source_file, '_\d{4}-\d{2}-\d{2}_([^/]+)\.\d+\.csv(\.gz)?$', 1), '')) AS symbol,
  CAST(make_timestamp(timestamp) AS DATE) AS session,
  count(*) FILTER (WHERE side = 'buy') AS n_buy,
  count(*) FILTER (WHERE side = 'sell') AS n_sell,
  count(*) FILTER (WHERE side IS NULL) AS n_null_side,
  count(*) FILTER (WHERE side IS NOT NULL AND side NOT IN ('buy', 'sell')) AS n_other,
  count(*) FILTER (WHERE side IS NULL OR side <> 'buy') AS n_signed_as_sell
FROM d
GROUP BY 1, 2
