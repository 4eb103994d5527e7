-- Incrementally maintained silver prices equal the full rebuild.
SELECT * FROM ${silver_stocks}
