-- The streamed archive equals the batch merge: per id the row of its latest pull.
SELECT id, pulled_at, page_id, page_name, ad_creative_body, spend, impressions FROM ({{merge_ad_archive}})
