-- uses: eligible_listings, deals
SELECT e.accountName, to_timestamp((epoch_us(e.ts) // 86400000000) * 86400) AS day, count(DISTINCT e.id) AS items,
       count(*) AS listed, count(d.seq) AS deals
FROM eligible_listings e LEFT JOIN deals d ON d.seq = e.seq
WHERE e.accountName IS NOT NULL
GROUP BY e.accountName, epoch_us(e.ts) // 86400000000
