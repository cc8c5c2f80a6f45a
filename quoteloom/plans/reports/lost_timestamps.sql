-- uses: sync_strict, sync_session, federal_holidays
SELECT pair_id, datetime_utc,
       CASE WHEN datetime_utc::DATE IN (SELECT date FROM federal_holidays WHERE closed)
              THEN 'holiday'
            WHEN datetime_utc::TIME < TIME '16:31:00' THEN 'before_open'
            ELSE 'after_close' END AS reason
FROM sync_strict ANTI JOIN sync_session USING (pair_id, datetime_utc)
