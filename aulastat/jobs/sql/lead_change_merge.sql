SELECT * FROM merged_lead
