-- Reported weekly spend of names with search ads, 0 floored to 0.01 and
-- zero-filled over the whole week span; rows are not summed per name.
WITH {{search_ads}}
SELECT * FROM weekly
