-- uses: fitted_samples
WITH fits AS (
  SELECT pair_id, sample, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta
  FROM fitted_samples
  GROUP BY pair_id, sample
  HAVING count(*) >= 30 AND min(y) < max(y) AND min(x) < max(x)
)
SELECT *, y - alpha - beta * x AS e, y1 - alpha - beta * x1 AS e1, y2 - alpha - beta * x2 AS e2
FROM fitted_samples JOIN fits USING (pair_id, sample)
