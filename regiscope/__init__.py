"""regiscope: Spark jobs for a registry of business establishments.

The package enriches the registry with an R&D tier, public-list matches and an
incentive fit score, builds the explorer's wide table with federal-debt and
register columns, computes the overview panels and answers explorer queries
(filters, sorting, paging and CSV export). Everything is expressed with the
DataFrame API so that Catalyst plans it and executors run it.

Layout:

* ``functions``  column expressions (ids, text folding, CSV field splitting)
* ``sources``    readers of the input tables, side lists and rules; sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming jobs over the registry change feed
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
