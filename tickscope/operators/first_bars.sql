-- Preview: the ten earliest one-second quote bars of every symbol and UTC session,
-- ranked from 1.
WITH bars AS (
  WITH t AS (
    SELECT
      coalesce(symbol, nullif(regexp_extract(source_file, '_\d{4}-\d{2}-\d{2}_([^/]+)\.\d+\.csv(\.gz)?$', 1), '')) AS symbol,
      CAST(make_timestamp(timestamp) AS DATE) AS session,
      timestamp - (((timestamp % 1000000) + 1000000) % 1000000) AS bar_us,
      timestamp,
      local_timestamp,
      (bid_price + ask_price) / 2 AS mid,
      ask_price - bid_price AS spread,
      bid_price AS best_bid,
      ask_price AS best_ask,
      bid_amount AS best_bid_sz,
      ask_amount AS best_ask_sz
    FROM quote_ticks
  )
  SELECT
    symbol,
    session,
    to_timestamp(bar_us // 1000000) AS ts,
    (max({'t': timestamp, 'l': local_timestamp, 'v': mid}) FILTER (WHERE mid IS NOT NULL)).v AS mid,
    (max({'t': timestamp, 'l': local_timestamp, 'v': spread}) FILTER (WHERE spread IS NOT NULL)).v AS spread,
    (max({'t': timestamp, 'l': local_timestamp, 'v': best_bid}) FILTER (WHERE best_bid IS NOT NULL)).v AS best_bid,
    (max({'t': timestamp, 'l': local_timestamp, 'v': best_ask}) FILTER (WHERE best_ask IS NOT NULL)).v AS best_ask,
    (max({'t': timestamp, 'l': local_timestamp, 'v': best_bid_sz}) FILTER (WHERE best_bid_sz IS NOT NULL)).v AS best_bid_sz,
    (max({'t': timestamp, 'l': local_timestamp, 'v': best_ask_sz}) FILTER (WHERE best_ask_sz IS NOT NULL)).v AS best_ask_sz
  FROM t
  GROUP BY symbol, session, bar_us
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol, session ORDER BY ts) AS INTEGER) AS bar_rank
  FROM bars
)
SELECT symbol, session, ts, bar_rank, mid, spread, best_bid, best_ask, best_bid_sz, best_ask_sz
FROM ranked
WHERE bar_rank <= 10
