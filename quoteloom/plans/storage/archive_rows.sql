SELECT *, CASE WHEN file_name = symbol || '_' || strftime(named, '%Y-%m-%d') || '.parquet'
               THEN named END AS file_date
FROM (SELECT *, try_cast(file_name[-18:-9] AS DATE) AS named FROM stored_ticks)
