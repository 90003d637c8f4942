-- uses: classified_replies
SELECT reply_id, status, CAST(len(events) AS INTEGER) AS raw_count,
       [json_extract_string(event, '$.event_summary') FOR event IN events] AS summaries
FROM classified_replies
