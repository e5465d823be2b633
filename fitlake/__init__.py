"""fitlake: a Spark-native lakehouse for an auto-parts catalogue and its
vehicle-compatibility feed.

Raw catalogue workbooks, a code-alias CSV and a JSON compatibility feed are
landed in a bronze layer, typed and reshaped in silver, joined into one
denormalised gold table and summarised by reports.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.

Sub-packages:

* ``functions`` -- column expressions and small per-value helpers
  (slugs, number parsing, row keys).
* ``operators`` -- reusable DataFrame operators (explode, pivot, skew-safe
  joins, keyed upsert, top-k with ties, connected components, sketches).
* ``sources`` -- readers and writers (CSV, workbooks, HTTP pages, feed
  payloads, tables, warehouse).
* ``plans`` -- the bronze/silver/gold layers, the reports and the data
  quality jobs built from the operators.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
