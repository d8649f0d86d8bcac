"""strata: a layered (Bronze / Silver / Gold) retail warehouse built on Spark DataFrames.

Raw order lines and returns land as delimited files; the Silver load types and
deduplicates them; the Gold load maintains a star schema of type-1 dimensions
with stable surrogate keys, a generated calendar and an append-only sales fact.
Side sources (document collections, API payloads, sequence files, workbooks,
relational tables) are read by the jobs in :mod:`strata.sources` and
:mod:`strata.plans`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
