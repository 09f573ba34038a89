SELECT lead_id, partner_id, season, stage_id, this_season - season AS seasons_back
FROM crm_lead
JOIN setting ON season IN (this_season, this_season - 1)
