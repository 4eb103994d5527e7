-- Largest repeat, surplus rows and number of duplicate event groups.
SELECT max(cnt) AS max_duplicates, sum(cnt - 1)::BIGINT AS duplicate_rows,
       count(*) AS duplicate_groups
FROM ${duplicate_event_groups}
