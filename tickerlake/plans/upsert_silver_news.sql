-- Incrementally maintained silver news equals the full rebuild.
SELECT * FROM ${silver_news}
