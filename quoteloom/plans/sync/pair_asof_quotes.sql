-- uses: quoted_pairs, clean_ticks
WITH matched AS (
  SELECT pair_id, a.datetime_utc, a.bid AS a_bid, a.ask AS a_ask, b.bid, b.ask,
         epoch_ms(a.datetime_utc) - epoch_ms(b.datetime_utc) AS age
  FROM quoted_pairs
  JOIN clean_ticks a ON a.symbol = symbol_a
  ASOF LEFT JOIN clean_ticks b ON b.symbol = symbol_b AND b.datetime_utc <= a.datetime_utc
)
SELECT pair_id, datetime_utc, a_bid, a_ask, if(age <= 300000, bid, NULL) AS b_bid,
       if(age <= 300000, ask, NULL) AS b_ask, if(age <= 300000, age, NULL) AS age_ms
FROM matched
