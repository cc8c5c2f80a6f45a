WITH days AS (
  SELECT range::DATE AS date, strftime(range, '%m-%d') AS month_day,
         strftime(range, '%b %a') AS month_weekday, (day(range) + 6) // 7 AS nth,
         month(range + INTERVAL 7 DAY) <> month(range) AS is_last
  FROM range(DATE '1960-01-01', DATE '2101-01-01', INTERVAL 1 DAY)
), named AS (
  SELECT date, CASE
    WHEN month_day = '01-01' THEN 'New Year''s Day'
    WHEN month_weekday = 'Jan Mon' AND nth = 3 AND year(date) >= 1986
      THEN 'Birthday of Martin Luther King, Jr.'
    WHEN month_weekday = 'Feb Mon' AND nth = 3 THEN 'Washington''s Birthday'
    WHEN month_weekday = 'May Mon' AND is_last THEN 'Memorial Day'
    WHEN month_day = '06-19' AND year(date) >= 2021 THEN 'Juneteenth National Independence Day'
    WHEN month_day = '07-04' THEN 'Independence Day'
    WHEN month_weekday = 'Sep Mon' AND nth = 1 THEN 'Labor Day'
    WHEN month_weekday = 'Oct Mon' AND nth = 2 THEN 'Columbus Day'
    WHEN month_day = '11-11' THEN 'Veterans Day'
    WHEN month_weekday = 'Nov Thu' AND nth = 4 THEN 'Thanksgiving Day'
    WHEN month_day = '12-25' THEN 'Christmas Day' END AS name
  FROM days
)
SELECT date + CASE isodow(date) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS date, name,
       name NOT IN ('Columbus Day', 'Veterans Day') AS closed
FROM named
WHERE name IS NOT NULL
