-- uses: eligible_listings
SELECT cleanName, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, count(*) AS listed,
       count(*) FILTER (WHERE price >= 0) AS priced,
       min(price) FILTER (WHERE price >= 0) AS min_price, max(price) FILTER (WHERE price >= 0) AS max_price,
       avg(price) FILTER (WHERE price >= 0) AS avg_price
FROM eligible_listings GROUP BY cleanName, epoch_us(ts) // 3600000000
