"""codeplume: code-metrics reports as Spark jobs.

Reads entity-metric exports, per-file line counts, copy-paste-detector
reports and nightly metric history, and computes the summaries, directory
rollups, duplicated-token coverage, merged per-file tables, distributions
and risk figures of a code-quality report, each as a lazy Spark DataFrame.
"""

__version__ = "0.1.0"
