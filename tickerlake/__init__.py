"""Spark-native market data lake: price bars and financial news.

The package turns landed quote and news feeds, plus a historical headline
archive, into bronze snapshots, silver tables and three gold analytic tables,
and audits them for missing values and duplicates. Everything is expressed
with the DataFrame API so Catalyst plans the work and the cluster runs it.

Subpackages:

* ``functions`` - Column -> Column helpers (time parsing, tickers, price metrics).
* ``sources`` - readers and writers for tables, JSON landings, CSV exports.
* ``operators`` - DataFrame -> DataFrame building blocks (dedupe, joins, audits).
* ``plans`` - the layer jobs and the named queries built from them.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
