-- Per topic partition of the three ping topics: messages, distinct keys, null keys, top key share, offsets.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "key" FROM (
    SELECT topic, "partition", "offset", "key" FROM plain_feed
    UNION ALL SELECT topic, "partition", "offset", "key" FROM flagged_feed
    UNION ALL SELECT topic, "partition", "offset", "key" FROM epoch_feed)
), per_key AS (
  SELECT topic, "partition", "key", count(*) AS n FROM msgs GROUP BY ALL
)
SELECT m.topic, m."partition", count(*) AS messages, count(DISTINCT m."key") AS keys,
       count(*) FILTER (WHERE m."key" IS NULL) AS null_keys,
       coalesce((SELECT max(n) FROM per_key k WHERE k.topic = m.topic AND k."partition" = m."partition"
                 AND k."key" IS NOT NULL), 0) / count(*) AS top_key_share,
       min(m."offset") AS first_offset, max(m."offset") AS last_offset
FROM msgs m GROUP BY m.topic, m."partition"
