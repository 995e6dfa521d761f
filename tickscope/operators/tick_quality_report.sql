-- Per feed and raw file: rows, repeats beyond the first copy, missing symbols and prices,
-- crossed books, non-positive prices and zero sizes (repeats included in every count).
WITH q AS (SELECT *, count(*) OVER (PARTITION BY source_file, exchange, symbol, timestamp, local_timestamp, ask_amount, ask_price, bid_price, bid_amount) AS c,
                  row_number() OVER (PARTITION BY source_file, exchange, symbol, timestamp, local_timestamp, ask_amount, ask_price, bid_price, bid_amount) AS rn
           FROM quote_ticks),
t AS (SELECT *, row_number() OVER (PARTITION BY source_file, exchange, symbol, timestamp, local_timestamp, id, side, price, amount) AS rn
      FROM trade_ticks)
SELECT 'quotes' AS feed, source_file,
  count(*) AS n_rows,
  count(*) FILTER (WHERE rn > 1) AS n_repeated,
  count(*) FILTER (WHERE symbol IS NULL) AS n_null_symbol,
  count(*) FILTER (WHERE bid_price IS NULL OR ask_price IS NULL) AS n_null_price,
  count(*) FILTER (WHERE bid_price IS NOT NULL AND ask_price IS NOT NULL AND ask_price < bid_price) AS n_crossed,
  count(*) FILTER (WHERE bid_price <= 0 OR ask_price <= 0) AS n_non_positive,
  count(*) FILTER (WHERE bid_amount + ask_amount = 0) AS n_zero_size
FROM q GROUP BY source_file
UNION ALL
SELECT 'trades' AS feed, source_file,
  count(*) AS n_rows,
  count(*) FILTER (WHERE rn > 1) AS n_repeated,
  count(*) FILTER (WHERE symbol IS NULL) AS n_null_symbol,
  count(*) FILTER (WHERE price IS NULL) AS n_null_price,
  CAST(0 AS BIGINT) AS n_crossed,
  count(*) FILTER (WHERE price <= 0) AS n_non_positive,
  count(*) FILTER (WHERE amount = 0) AS n_zero_size
FROM t GROUP BY source_file
