"""vetta: data profiling and data-quality checks as Spark DataFrame jobs.

Given a table, vetta profiles its columns, infers what they mean and which
hold personal data, proposes quality rules, and applies completeness,
pattern, format, range, outlier, cross-column, uniqueness and correlation
rules to every row, returning an audit table, per-rule verdicts and a review
queue. Everything is declared with the DataFrame API, so Catalyst plans it
and the cluster runs it; only rule records and small per-group statistics
are ever read on the driver.
"""

__version__ = "0.1.0"
