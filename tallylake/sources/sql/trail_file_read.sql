SELECT
    object_key,
    position,
    account,
    region,
    folder_date,
    record ->> 'eventID' AS eventid,
    record ->> 'eventTime' AS eventtime,
    record ->> 'eventSource' AS eventsource,
    record ->> 'eventName' AS eventname,
    record ->> 'errorCode' AS errorcode,
    record ->> '$.userIdentity.type' AS identity_type,
    record ->> '$.userIdentity.sessionContext.sessionIssuer.userName' AS issuer,
    record ->> '$.resources[0].ARN' AS first_resource_arn,
    record ->> 'readOnly' AS readonly
FROM file_records
