-- uses: dedup_listings
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour,
  CASE WHEN note IS NULL THEN 'no_note'
       WHEN strpos(lower(note), '~b/o') = 0 THEN 'not_buyout'
       WHEN NOT (strpos(lower(note), 'chaos') > 0 OR strpos(lower(note), 'exa') > 0 OR strpos(lower(note), 'jeweller') > 0
                 OR strpos(lower(note), 'fusing') > 0 OR strpos(lower(note), 'alchemy') > 0) THEN 'unknown_currency'
       WHEN try_cast(nullif(regexp_extract(note, '(?s)[0-9].*[ \t\n\x0B\f\r]', 0), '') AS DOUBLE) IS NULL THEN 'bad_amount'
       ELSE 'ok' END AS status,
  count(*) AS listings
FROM dedup_listings GROUP BY 1, 2
