-- uses: spanned_days
SELECT DISTINCT date FROM spanned_days
