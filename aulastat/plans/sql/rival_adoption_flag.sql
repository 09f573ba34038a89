SELECT partner_id, season, has_rival FROM recent_standing
