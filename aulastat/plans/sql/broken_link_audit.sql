WITH pointer (link, value, is_known) AS (
    SELECT 'place.parent_id', parent_id, parent_id IN (SELECT place_id FROM place) FROM place
    UNION ALL
    SELECT 'product.category_id', category_id, category_id IN (SELECT category_id FROM category)
    FROM product
    UNION ALL
    SELECT 'partner.place_id', place_id, place_id IN (SELECT place_id FROM place) FROM partner
    UNION ALL
    SELECT 'partner.user_id', user_id, user_id IN (SELECT user_id FROM app_user) FROM partner
    UNION ALL
    SELECT 'enrolment.partner_id', partner_id, partner_id IN (SELECT partner_id FROM partner)
    FROM enrolment
    UNION ALL
    SELECT 'enrolment.region_id', region_id, region_id IN (SELECT place_id FROM place)
    FROM enrolment
    UNION ALL
    SELECT 'crm_lead.partner_id', partner_id, partner_id IN (SELECT partner_id FROM partner)
    FROM crm_lead
    UNION ALL
    SELECT 'crm_lead.stage_id', stage_id, stage_id IN (SELECT stage_id FROM crm_stage) FROM crm_lead
    UNION ALL
    SELECT 'own_adoption.lead_id', lead_id, lead_id IN (SELECT lead_id FROM crm_lead)
    FROM own_adoption
    UNION ALL
    SELECT 'own_adoption.product_id', product_id, product_id IN (SELECT product_id FROM product)
    FROM own_adoption
    UNION ALL
    SELECT 'rival_adoption.lead_id', lead_id, lead_id IN (SELECT lead_id FROM crm_lead)
    FROM rival_adoption
)
SELECT
    link,
    count(pointer.link) AS total_rows,
    total_rows - count(value) AS null_rows,
    count(value) FILTER (NOT is_known) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT is_known) AS orphan_ids
FROM unnest([
    'place.parent_id', 'product.category_id', 'partner.place_id', 'partner.user_id',
    'enrolment.partner_id', 'enrolment.region_id', 'crm_lead.partner_id', 'crm_lead.stage_id',
    'own_adoption.lead_id', 'own_adoption.product_id', 'rival_adoption.lead_id'
]) links (link)
LEFT JOIN pointer USING (link)
GROUP BY link
