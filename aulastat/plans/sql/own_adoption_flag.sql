SELECT partner_id, season, has_adoption FROM recent_standing
