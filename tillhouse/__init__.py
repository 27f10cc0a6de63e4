"""tillhouse: an incremental retail star-schema warehouse built on Spark.

Nested point-of-sale transaction documents land as JSON-array files. tillhouse
reads them in batch or with Structured Streaming, flattens them into staging
tables, upserts the store, customer and product dimensions, appends unseen
transactions and line items under stable surrogate keys, enforces the key and
type rules of the warehouse, and answers the warehouse's read queries.

Every operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans it and whole-stage code generation runs it.
"""

__all__ = ["schema", "functions", "operators", "sources", "plans", "streaming"]
