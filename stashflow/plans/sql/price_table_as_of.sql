-- uses: trailing_price_stats
SELECT cleanName AS id, cleanName AS name, avgPrice, STD, threshold, ts AS as_of FROM (
  SELECT *, row_number() OVER (PARTITION BY cleanName ORDER BY ts DESC, seq DESC) AS rn
  FROM trailing_price_stats WHERE ts < TIMESTAMPTZ '2026-03-04 00:00:00+00') WHERE rn = 1
