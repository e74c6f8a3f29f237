"""gavel: Spark DataFrame jobs for running a club player auction at any scale.

The package scores registered players, builds the draw pool, checks bids
against team budgets, applies sales, priority marks and undos from an action
log (in batch or from a stream), and reports spending, rosters and rankings.

Layout:
    gavel.functions  column expressions (scoring, action normalisation, labels)
    gavel.operators  DataFrame -> DataFrame operators
    gavel.sources    table reading, CSV import/export and snapshot storage
    gavel.streaming  Structured Streaming jobs over the action log and bids
    gavel.plans      end-to-end jobs: read tables, run operators, write results
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
