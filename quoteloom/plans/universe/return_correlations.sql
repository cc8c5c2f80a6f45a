-- uses: five_minute_returns
SELECT x.symbol AS symbol_x, y.symbol AS symbol_y, count(*) AS shared_returns,
       CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
            THEN corr(x.value, y.value) END AS correlation
FROM five_minute_returns x JOIN five_minute_returns y ON x.bucket = y.bucket AND x.symbol < y.symbol
GROUP BY x.symbol, y.symbol
HAVING count(*) >= 30
