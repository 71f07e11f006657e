-- The streamed regional shares equal the batch regional shares.
{{regional_budget_share}}
