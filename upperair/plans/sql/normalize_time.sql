-- Delivery time of each level as a UTC instant.
-- Timestamps are returned as naive UTC wall-clock values.
SELECT q."delivery_id", q."seq", timezone('UTC', q."time") AS "time"
FROM (
SELECT delivery_id, seq, timezone('UTC', date) AS time FROM level_batches
) q
