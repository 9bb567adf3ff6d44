"""vaultline: Spark jobs that turn tokenized-vault (ERC-4626) event logs into query-ready tables.

The package decodes Deposit, Withdraw and share Transfer logs with exact 256-bit amounts, adds block
times and contract names, appends new rows without duplicates to monthly Parquet tables, and keeps a
ledger of processed block ranges from which it finds gaps, plans repairs and resumes. Every operator
is a DataFrame function keyed by address, so one job serves any number of vaults.

Layout:
    sources    reading the input tables (and a chain node through a Python data source)
    functions  column expressions: hex normalisation, 256-bit words, event signatures
    operators  pure DataFrame operators (decode, enrich, dedup, chunks, coverage, analytics)
    plans      the event store and the indexing pipelines that write to it
    streaming  Structured Streaming ingest
    jobs       one function per named query, taking (spark, folder of input tables)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
