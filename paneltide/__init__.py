"""paneltide: entity x period panel analytics on Spark DataFrames.

Every operator is a plain function from DataFrame (or Column) to DataFrame
(or Column), so operators compose with ``DataFrame.transform`` and all data
work stays inside Spark's optimizer and whole-stage code generation.

Subpackages:

- ``sources``: reading landed feed extracts with fixed schemas, and sinks
  (tables, CSV, JSON Lines).
- ``functions``: column expressions (strict number parsing, rounding, safe
  ratios, clamping, report formatting) and the Student-t helpers used by
  the regression solve.
- ``operators``: cleaning, reshaping, windows, concentration, summaries,
  data-quality audits, regression, scoring and report documents.
- ``plans``: the analysis jobs that read the feed tables and return a result
  DataFrame, plus incremental ingest and the end-to-end run.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
