SELECT partner_id, season, has_info FROM recent_standing
