-- Raw spellings per normal form across the three feeds.
SELECT upper(trim(spelling, ' ')) AS ticker, count(DISTINCT spelling) AS spellings,
       list_sort(list(DISTINCT spelling)) AS variants
FROM (SELECT ticker AS spelling FROM quote_landings
      UNION ALL SELECT stock FROM news_landings
      UNION ALL SELECT stock FROM headline_archive)
WHERE spelling IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT spelling) > 1
