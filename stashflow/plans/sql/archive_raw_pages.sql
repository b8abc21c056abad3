SELECT cursor, arg_max(fetched_at, fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body, count(*) AS fetch_count
FROM market_pages GROUP BY cursor
