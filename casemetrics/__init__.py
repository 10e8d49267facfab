"""casemetrics: Spark analytics for epidemic case counts reported by place and date.

The package is layered the way a Spark job is written:

* ``functions``  column expressions (safe ratios, rounding, date and text helpers);
* ``sources``    readers and writers (Parquet tables, raw CSV export lines, partitioned sinks);
* ``operators``  lazy DataFrame-to-DataFrame building blocks (rates, totals, windows, joins,
                 rankings, feed de-duplication, quality checks, sketches, models);
* ``plans``      named analyses that read the input tables from a folder and compose operators,
                 plus the report jobs that write several datasets at once;
* ``streaming``  Structured Streaming jobs over the county feed.

Operators never print or change session settings and return lazy DataFrames. A few run a
small job while building the plan, each saying so: a bounded row count before a broadcast, a
lineage cut into the shared checkpoint folder (iterative spike rounds, distributed ranking,
anomaly scoring), the one-row type decision of CSV type inference, and the distinct days of
a streaming micro-batch.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "workspace"]
