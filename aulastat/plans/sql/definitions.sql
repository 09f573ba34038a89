-- The terms that the statements share.
WITH setting AS (
    SELECT season AS this_season FROM company
),
-- Own adoptions, once each, of a product in a known category that passes the filter.
sale AS (
    SELECT DISTINCT own_adoption.*, category_id, chosen.name AS category
    FROM own_adoption
    JOIN product USING (product_id)
    JOIN (SELECT * FROM category WHERE $category_filter) chosen USING (category_id)
),
school_lead AS (
    SELECT * FROM crm_lead SEMI JOIN partner USING (partner_id)
),
school AS (
    SELECT
        partner.*,
        low.name AS commune,
        middle.name AS city,
        high.name AS region,
        high.place_id AS region_id
    FROM partner
    LEFT JOIN place low ON low.place_id = partner.place_id
    LEFT JOIN place middle ON middle.place_id = low.parent_id
    LEFT JOIN place high ON high.place_id = middle.parent_id
),
-- Each partner record with every record, itself included, that codes and e-mails chain it to.
same_school AS (
    WITH RECURSIVE mark AS (
        SELECT partner_id, unnest([
            'code ' || nullif(lower(trim(school_code, ' ')), ''),
            'mail ' || nullif(lower(trim(email, ' ')), '')
        ]) AS label
        FROM partner
    ),
    reached AS (
        SELECT partner_id, partner_id AS other FROM partner
        UNION
        SELECT reached.partner_id, onward.partner_id
        FROM reached
        JOIN mark ON mark.partner_id = other
        JOIN mark onward USING (label)
    )
    SELECT * FROM reached
),
sales_user AS (
    SELECT
        user_id,
        if(
            regexp_matches(login, '^[^@]*\.[^@]*@'),
            regexp_replace(split_part(login, '@', 1), '\.', ' '),
            '(no asignado)'
        ) AS owner_name
    FROM app_user
),
-- One row per school and season with leads.
standing AS (
    SELECT
        partner_id,
        season,
        count(*) AS leads,
        (count(own.lead_id) > 0)::INT AS has_adoption,
        (count(rival.lead_id) > 0)::INT AS has_rival,
        greatest(has_adoption, has_rival) AS has_info,
        3 - has_info - has_adoption AS status
    FROM school_lead
    LEFT JOIN (SELECT DISTINCT lead_id FROM sale WHERE category IS NOT NULL) own
        ON own.lead_id = school_lead.lead_id
    LEFT JOIN (SELECT DISTINCT lead_id FROM rival_adoption) rival
        ON rival.lead_id = school_lead.lead_id
    WHERE season IS NOT NULL
    GROUP BY partner_id, season
),
recent_standing AS (
    SELECT standing.*, season = this_season AS is_current
    FROM standing
    JOIN setting ON season IN (this_season, this_season - 1)
),
status_pair AS (
    SELECT partner_id, now.status AS status_current, before.status AS status_prev
    FROM (SELECT * FROM recent_standing WHERE is_current) now
    FULL JOIN (SELECT * FROM recent_standing WHERE NOT is_current) before USING (partner_id)
),
-- The category names that each school adopts in each season.
choice AS (
    SELECT DISTINCT partner_id, season, category
    FROM sale
    JOIN school_lead USING (lead_id)
    WHERE category IS NOT NULL AND season IS NOT NULL
),
sold AS (
    SELECT DISTINCT category
    FROM sale
    JOIN crm_lead USING (lead_id)
    JOIN setting ON season = this_season
),
cell AS (
    SELECT
        partner_id,
        season,
        is_current,
        category,
        if(choice.season IS NULL, 3 - has_rival, 1) AS status
    FROM (SELECT * FROM recent_standing, sold)
    LEFT JOIN choice USING (partner_id, season, category)
),
cell_pair AS (
    SELECT partner_id, category, now.status AS status_current, before.status AS status_prev
    FROM (SELECT * FROM cell WHERE is_current) now
    FULL JOIN (SELECT * FROM cell WHERE NOT is_current) before USING (partner_id, category)
),
-- The partner report's wording for each previous and current status; 0 stands for no leads.
wording (before, now, status_change) AS (
    VALUES
        (1, 1, 'Se mantiene adoptado'),
        (1, 2, 'De adoptado a no adoptado'),
        (1, 3, 'De adoptado a sin info'),
        (1, 0, 'De adoptado a sin info'),
        (2, 1, 'De no adoptado a adoptado'),
        (2, 2, 'Se mantiene no adoptado'),
        (2, 3, 'De no adoptado a sin info'),
        (2, 0, 'De no adoptado a sin info'),
        (3, 1, 'De no adoptado a adoptado'),
        (3, 2, 'De sin info a no adoptado'),
        (3, 3, 'Se mantiene sin info'),
        (3, 0, 'Se mantiene sin info'),
        (0, 1, 'De no adoptado a adoptado'),
        (0, 2, 'Se mantiene no adoptado'),
        (0, 3, 'Se mantiene sin info')
),
head_count AS (
    SELECT enrolment.*, name AS region FROM enrolment JOIN place ON place_id = region_id
),
-- Every pairing of an enrolment row with a lead of the same school.
staged_count AS (
    SELECT partner_id, season, stage_id, region, students
    FROM head_count
    JOIN crm_lead USING (partner_id)
    SEMI JOIN crm_stage USING (stage_id)
),
-- The same for this season, once for each column of the stage report and once for none.
stage_figure AS (
    SELECT region, heading, sum(students)::BIGINT AS students, count(DISTINCT partner_id) AS schools
    FROM staged_count
    JOIN setting ON season = this_season
    LEFT JOIN (
        VALUES
            ('proposal', [4]),
            ('negotiation', [5]),
            ('qualification', [3]),
            ('no_info', [15]),
            ('total', [3, 4, 5, 15])
    ) headings (heading, stages) ON list_contains(stages, stage_id)
    GROUP BY ALL
),
last_change AS (
    SELECT DISTINCT ON (lead_id) * FROM lead_change ORDER BY changed_at DESC, change_id DESC
),
merged_lead AS (
    WITH applied AS (
        SELECT last_change.*, note
        FROM last_change
        LEFT JOIN crm_lead USING (lead_id)
        WHERE (updated_at > changed_at) IS NOT TRUE
    )
    SELECT * FROM crm_lead ANTI JOIN applied USING (lead_id)
    UNION ALL
    SELECT lead_id, partner_id, season, stage_id, changed_at, note FROM applied WHERE op <> 'delete'
)
