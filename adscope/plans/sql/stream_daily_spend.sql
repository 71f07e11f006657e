-- The streamed daily spend equals the batch daily spend.
{{daily_spend}}
