-- One landed row per article of each response whose body is a JSON object
-- with an array-valued articles field.
WITH valid AS (
    SELECT response_id, run_date, stock, body FROM news_payloads
    WHERE coalesce(try(json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'),
                   false)
),
articles AS (
    SELECT stock, run_date, unnest(json_extract(body, '$.articles[*]')) AS a FROM valid
)
SELECT stock,
       json_extract_string(a, '$.id') AS news_id,
       json_extract_string(a, '$.content.title') AS title,
       json_extract_string(a, '$.content.summary') AS summary,
       json_extract_string(a, '$.content.pubDate') AS pub_date,
       json_extract_string(a, '$.content.provider.displayName') AS provider,
       json_extract_string(a, '$.content.providerPublishTime') AS provider_publish_time,
       json_extract_string(a, '$.content.canonicalUrl.url') AS canonical_url,
       json_extract_string(a, '$.content.thumbnail.originalUrl') AS thumbnail,
       json_extract_string(a, '$.content.language') AS language,
       json_extract_string(a, '$.content.region') AS region,
       run_date AS scraped_date
FROM articles
