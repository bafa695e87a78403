SELECT
    id AS event_id,
    event_time,
    eventname AS event_name,
    eventsource AS event_source,
    list_filter(
        [useridentity.sessioncontext.sessionissuer.username, useridentity.username, useridentity.type, 'unknown'],
        lambda name: name <> ''
    )[1] AS actor,
    if(useridentity.type <> '', useridentity.type, 'unknown') AS actor_type,
    if(sourceipaddress <> '', sourceipaddress, 'unknown') AS source_ip,
    if(useragent <> '', useragent, 'unknown') AS user_agent,
    if(errorcode <> '', errorcode, 'None') AS error_code,
    if(errormessage <> '', errormessage, 'None') AS error_message,
    'No' AS is_read_only,
    CASE
        WHEN regexp_matches(eventname, '^(Create|Update|Delete)') THEN eventname[:6]
        WHEN regexp_matches(eventname, '^(Describe|List|Search|Get)') THEN 'Read'
        ELSE 'Other'
    END AS operation_kind,
    region AS aws_region,
    if(errorcode <> '', 0, 1) AS successful_calls,
    1 - successful_calls AS failed_calls,
    1 AS api_calls
FROM (SELECT id, event_time, region, detail.* FROM workspace_envelopes)
