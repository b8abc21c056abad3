-- uses: priced_listings
SELECT cleanName, to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 21600) AS window_end,
       count(*) AS n, sum(price) AS sum_price, sum(price * price) AS sum_sq
FROM (SELECT cleanName, price, unnest(range(epoch_us(ts) // 3600000000 - 5, epoch_us(ts) // 3600000000 + 1)) AS h
      FROM priced_listings)
GROUP BY cleanName, h
