-- Per topic, distinct messages with equal key and value bytes delivered more than once.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM (
    SELECT * FROM plain_feed UNION ALL SELECT * FROM flagged_feed UNION ALL SELECT * FROM epoch_feed)
  WHERE "value" IS NOT NULL
)
SELECT topic, "key", "value", count(DISTINCT "offset") AS copies,
       timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts
FROM msgs GROUP BY topic, "key", "value" HAVING count(*) > 1
