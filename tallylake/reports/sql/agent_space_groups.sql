WITH RECURSIVE newest AS (
    SELECT agent_id, event_name, spaces
    FROM agent_changes
    WHERE agent_id IS NOT NULL
    QUALIFY millis = max(millis) OVER (PARTITION BY agent_id)
),
existing AS (
    SELECT agent_id FROM newest
    EXCEPT
    SELECT agent_id FROM newest WHERE event_name = 'DeleteAgent'
),
attachments AS (
    SELECT DISTINCT agent_id, element ->> '$' AS space
    FROM (
        SELECT agent_id, unnest(json_extract(if(json_valid(spaces), spaces, NULL), '$[*]')) AS element
        FROM newest
        SEMI JOIN existing USING (agent_id)
    )
    WHERE json_type(element) = 'VARCHAR'
),
-- A space is reached by each agent from which a chain of greater agents leads to it.
reached AS (
    SELECT space, min(agent_id) AS origin FROM attachments GROUP BY space
    UNION
    SELECT onward.space, origin
    FROM reached
    JOIN attachments AS member USING (space)
    JOIN attachments AS onward USING (agent_id)
    WHERE origin <= agent_id
),
space_groups AS (
    SELECT space, min(origin) AS least_agent FROM reached GROUP BY space
),
members AS (
    SELECT agent_id, coalesce(min(least_agent), agent_id) AS group_id
    FROM existing
    LEFT JOIN attachments USING (agent_id)
    LEFT JOIN space_groups USING (space)
    GROUP BY agent_id
)
SELECT
    agent_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_agents,
    (SELECT count(*) FROM space_groups WHERE least_agent = group_id) AS group_spaces
FROM members
