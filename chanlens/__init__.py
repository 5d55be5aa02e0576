"""chanlens: marketing-performance analytics and sales forecasting on Spark.

The library conforms sales exports from six travel product lines, attributes
every sale to a marketing channel with per-line rules, combines voucher cost
with a hand-kept spend ledger, and reports budget, orders, units, cost per
order, cost per unit and order share per product line and channel.  It also
decomposes and forecasts any number of daily sales series in parallel.

Sub-packages:

* ``sources``   - readers and writers for exports, ledger, lookups and series
* ``functions`` - column-level helpers (text tests, parsing, safe ratios)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - whole jobs taking ``(spark, data_dir, **params)``
* ``streaming`` - incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
