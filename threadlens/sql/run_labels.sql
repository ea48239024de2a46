-- Window bounds and date labels of each landed run date.
SELECT extract_date,
       strftime(CAST(extract_date - 2 AS TIMESTAMP) + INTERVAL 22 HOUR, '%Y-%m-%dT%H:%M:%S.00Z') AS start_time,
       strftime(CAST(extract_date AS TIMESTAMP) + INTERVAL 22 HOUR, '%Y-%m-%dT%H:%M:%S.00Z') AS end_time,
       strftime(extract_date, '%Y-%m-%d') AS ds, strftime(extract_date, '%Y%m%d') AS ds_nodash,
       'extract_date=' || strftime(extract_date, '%Y-%m-%d') AS partition,
       'novaloom_' || strftime(extract_date, '%Y%m%d') || '.json' AS file_name
FROM (SELECT DISTINCT extract_date FROM page_lines)
