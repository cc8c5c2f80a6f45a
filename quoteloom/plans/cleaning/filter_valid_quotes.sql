-- uses: standardize_ticks
SELECT * FROM standardize_ticks WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask >= bid
