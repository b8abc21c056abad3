-- uses: eligible_listings
SELECT cleanName, currency, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY cleanName) AS share
FROM (SELECT cleanName,
        CASE WHEN strpos(lower(note), 'chaos') > 0 THEN 'chaos' WHEN strpos(lower(note), 'exa') > 0 THEN 'exa'
             WHEN strpos(lower(note), 'jeweller') > 0 THEN 'jeweller' WHEN strpos(lower(note), 'fusing') > 0 THEN 'fusing'
             ELSE 'alchemy' END AS currency
      FROM eligible_listings)
GROUP BY cleanName, currency
