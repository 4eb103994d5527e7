-- Silver news rows per source system.
SELECT source_system, count(*) AS count FROM ${silver_news} GROUP BY source_system
