-- uses: lost_timestamps
SELECT pair_id, row_number() OVER (PARTITION BY pair_id ORDER BY datetime_utc)::INT AS position,
       datetime_utc
FROM lost_timestamps
QUALIFY position <= 10
