"""shardex: build sharded, searchable document indexes from Parquet tables with Spark.

Rows are conformed to a declared or inferred schema, validated, deduplicated by key and
analysed into terms.  An index is a folder of ordinary Parquet tables (documents, postings,
term statistics, field lengths and the field list), and searches are DataFrame jobs that
join a whole table of requests against those tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
