-- The backfill rebuilds exactly silver news.
SELECT * FROM ${silver_news}
