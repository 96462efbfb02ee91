"""revlens: business-review analytics as Spark jobs.

The library reads an export of business-review data (businesses, users,
reviews, tips, photos, a business change feed and the raw lines of export
archives), lands and validates it, and answers ranked questions about it.
Every report is a lazy DataFrame transformation; the caller owns the
SparkSession.

Layout:
    functions/  column expressions (date reading, dataset names, JSON rows)
    operators/  reusable DataFrame operators (top-N, dedupe, sketches, graph)
    sources/    archive, catalog and JSON-lines ingest
    plans/      the reports and analytics built from the operators
    streaming/  Structured Streaming jobs
    jobs        one entry point per job, taking (spark, folder)
"""

__all__ = ["jobs", "tables", "session"]
