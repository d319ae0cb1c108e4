"""marquee: rating analytics on Spark.

DataFrame-in, DataFrame-out operators for user/item rating logs: parsing raw
drops, data-quality audits, exploration tables, seeded stratified hold-out
splits without cold-start rows, and ordered additive-effect rating models with
shrinkage tuning, plus Structured Streaming jobs over a live rating feed.

Subpackages:

- ``sources``: typed table readers and raw ``::`` text parsers.
- ``functions``: column expressions shared by every job.
- ``operators``: relational building blocks (prepare, split, fit, rank, ...).
- ``plans``: end-user jobs ``(spark, tables_dir) -> DataFrame``.
- ``streaming``: Structured Streaming jobs over the rating feed.
"""

__version__ = "0.1.0"
