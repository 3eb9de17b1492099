"""bizlens: business analytics reports as Spark DataFrame jobs.

The package turns five families of raw business tables (restaurant loyalty,
pizza delivery, video subscriptions, a bank with storage allocation, weekly
retail sales) into reports.  Every report is a lazy DataFrame built from
Spark's built-in expressions, so Catalyst plans it and the cluster runs it.

Layout:
  sources/    declared schemas, table readers and writers
  functions/  column expressions: cleaning, exact rounding, text formats, dates
  operators/  reusable DataFrame operators (ranking, lists, states, series)
  plans/      the reports of each domain, with equivalent DuckDB SQL
  streaming/  incremental jobs that keep tables current as rows arrive
"""

__version__ = "0.1.0"
