WITH pair AS (
    SELECT
        'crm_lead' AS table_name,
        old.lead_id AS old_id,
        new.lead_id AS new_id,
        old.partner_id AS partner_id_before,
        new.partner_id AS partner_id_after,
        old.season AS season_before,
        new.season AS season_after,
        old.stage_id AS stage_id_before,
        new.stage_id AS stage_id_after
    FROM crm_lead old
    FULL JOIN crm_lead_later new ON old.lead_id = new.lead_id
    UNION BY NAME
    SELECT
        'own_adoption' AS table_name,
        old.adoption_id AS old_id,
        new.adoption_id AS new_id,
        old.lead_id AS lead_id_before,
        new.lead_id AS lead_id_after,
        old.product_id AS product_id_before,
        new.product_id AS product_id_after
    FROM own_adoption old
    FULL JOIN own_adoption_later new ON old.adoption_id = new.adoption_id
    UNION BY NAME
    SELECT
        'rival_adoption' AS table_name,
        old.rival_id AS old_id,
        new.rival_id AS new_id,
        old.lead_id AS lead_id_before,
        new.lead_id AS lead_id_after
    FROM rival_adoption old
    FULL JOIN rival_adoption_later new ON old.rival_id = new.rival_id
)
SELECT
    table_name,
    coalesce(old_id, new_id) AS row_id,
    if(old_id IS NULL, 'insert', if(new_id IS NULL, 'delete', 'update')) AS action,
    * EXCLUDE (table_name, old_id, new_id)
FROM pair
WHERE [old_id, partner_id_before, season_before, stage_id_before, lead_id_before, product_id_before]
    IS DISTINCT FROM
    [new_id, partner_id_after, season_after, stage_id_after, lead_id_after, product_id_after]
