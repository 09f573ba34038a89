SELECT partner_id, commune, city, region, region_id FROM school
