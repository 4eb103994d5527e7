"""DataFrame -> DataFrame building blocks: conformance, dedupe, joins, audits."""
