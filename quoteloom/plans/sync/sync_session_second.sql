-- A day has 23,281 slots, from 16:31:00 to 22:59:00.
-- uses: pair_days, pair_legs, second_bars
WITH days AS (
  SELECT pair_id, date, date + INTERVAL 991 MINUTE AS opens,
         row_number() OVER (PARTITION BY pair_id ORDER BY date) - 1 AS day_number
  FROM pair_days
  WHERE trading
), offered AS (
  SELECT l.pair_id, leg, bars.*,
         day_number * 23281 + date_diff('second', opens, datetime_utc) + unnest(range(6)) AS slot
  FROM pair_legs l
  JOIN second_bars bars USING (symbol)
  JOIN days d ON d.pair_id = l.pair_id AND d.date = datetime_utc::DATE
  WHERE datetime_utc::TIME BETWEEN TIME '16:31:00' AND TIME '22:59:00'
), filled AS (
  SELECT * FROM offered
  QUALIFY row_number() OVER (PARTITION BY pair_id, leg, slot ORDER BY datetime_utc DESC) = 1
)
SELECT a.pair_id, opens + to_seconds(a.slot % 23281) AS datetime_utc,
       a.open AS a_open, a.high AS a_high, a.low AS a_low, a.close AS a_close,
       a.bid AS a_bid, a.ask AS a_ask, a.spread AS a_spread,
       b.open AS b_open, b.high AS b_high, b.low AS b_low, b.close AS b_close,
       b.bid AS b_bid, b.ask AS b_ask, b.spread AS b_spread
FROM filled a
JOIN filled b ON a.pair_id = b.pair_id AND a.slot = b.slot AND a.leg = 'a' AND b.leg = 'b'
JOIN days d ON d.pair_id = a.pair_id AND day_number = a.slot // 23281
