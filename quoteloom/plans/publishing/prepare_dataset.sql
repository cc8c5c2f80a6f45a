-- uses: sync_session
-- replaces: standardize_ticks with ticks_in_store
-- replaces: quoted_pairs with master_pair
SELECT datetime_utc, COLUMNS('^a_(.*)') AS "etf_us_\1", COLUMNS('^b_(.*)') AS "idx500_\1"
FROM sync_session
