-- uses: sightings
SELECT note,
  CASE WHEN strpos(lower(note), '~b/o') = 0 THEN -2.0
       WHEN strpos(lower(note), 'chaos') > 0 THEN coalesce(try_cast(nullif(regexp_extract(note, '(?s)[0-9].*[ \t\n\x0B\f\r]', 0), '') AS DOUBLE), -3.0)
       WHEN strpos(lower(note), 'exa') > 0 THEN coalesce(try_cast(nullif(regexp_extract(note, '(?s)[0-9].*[ \t\n\x0B\f\r]', 0), '') AS DOUBLE), -3.0) * 83
       WHEN strpos(lower(note), 'jeweller') > 0 THEN coalesce(try_cast(nullif(regexp_extract(note, '(?s)[0-9].*[ \t\n\x0B\f\r]', 0), '') AS DOUBLE), -3.0) / 12
       WHEN strpos(lower(note), 'fusing') > 0 THEN coalesce(try_cast(nullif(regexp_extract(note, '(?s)[0-9].*[ \t\n\x0B\f\r]', 0), '') AS DOUBLE), -3.0) / 2.9
       WHEN strpos(lower(note), 'alchemy') > 0 THEN coalesce(try_cast(nullif(regexp_extract(note, '(?s)[0-9].*[ \t\n\x0B\f\r]', 0), '') AS DOUBLE), -3.0) / 2.5
       ELSE -1.0 END AS price,
  CASE WHEN strpos(lower(note), '~b/o') = 0 THEN 'not_buyout'
       WHEN NOT (strpos(lower(note), 'chaos') > 0 OR strpos(lower(note), 'exa') > 0 OR strpos(lower(note), 'jeweller') > 0
                 OR strpos(lower(note), 'fusing') > 0 OR strpos(lower(note), 'alchemy') > 0) THEN 'unknown_currency'
       WHEN try_cast(nullif(regexp_extract(note, '(?s)[0-9].*[ \t\n\x0B\f\r]', 0), '') AS DOUBLE) IS NULL THEN 'bad_amount'
       ELSE 'ok' END AS price_status
FROM (SELECT DISTINCT note FROM sightings WHERE note IS NOT NULL)
