-- Quotes table: every raw quote row (repeats kept) with its symbol and UTC session,
-- renamed book columns, mid and spread.
SELECT
  coalesce(symbol, nullif(regexp_extract(source_file, '_\d{4}-\d{2}-\d{2}_([^/]+)\.\d+\.csv(\.gz)?$', 1), '')) AS symbol,
  CAST(make_timestamp(timestamp) AS DATE) AS session,
  timestamp, local_timestamp, exchange, source_file,
  bid_price AS best_bid,
  ask_price AS best_ask,
  bid_amount AS best_bid_sz,
  ask_amount AS best_ask_sz,
  (bid_price + ask_price) / 2 AS mid,
  ask_price - bid_price AS spread
FROM quote_ticks
