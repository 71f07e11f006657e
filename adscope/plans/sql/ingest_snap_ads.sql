-- Short-video ads of the country (exact code) starting on or after 2020-09-01.
WITH {{snap_ads}}
SELECT * FROM snap
