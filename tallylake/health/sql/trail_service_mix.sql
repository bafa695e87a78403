SELECT
    eventsource,
    count(*) AS records,
    count(DISTINCT eventid) AS events,
    count(*) / (SELECT count(*) FROM trail_records) AS share
FROM trail_records
GROUP BY eventsource
