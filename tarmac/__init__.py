"""tarmac: a Spark-native star-schema pipeline and report library for monthly
airline delay statistics.

Delivered extract files of monthly carrier-airport delay reports are merged into
current rows, staged, turned into a star schema (carrier, airport and date
dimensions plus a flights fact), published, exported for a warehouse loader and
reported on. Every step is a DataFrame transformation that Spark plans and runs
in parallel.

Layout:

- ``sources``: reading the delivered tables and CSV extracts, CSV export and
  warehouse loads.
- ``functions``: column expressions (label parsing, measure cleaning, ratios,
  percent change, the strict dominant-cause rule).
- ``operators``: generic DataFrame operators (gapless sequence ids, latest
  version per key, ranks inside large groups).
- ``plans``: the domain jobs, from current rows to reports.
- ``streaming``: Structured Streaming jobs over arriving extracts.
- ``tasks``: one function per named job, taking a session and a folder of
  input tables.
"""

__all__ = ["schemas"]
