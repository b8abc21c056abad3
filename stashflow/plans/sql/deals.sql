-- uses: trailing_price_stats
SELECT seq, ts, cleanName, price, n, avgPrice, STD
FROM trailing_price_stats
WHERE price > 0 AND price < 999 AND price <= avgPrice - STD + 1e-9
