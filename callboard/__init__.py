"""Spark-native analytics for a telephone sales team.

The library reads three tables (staff, call_areas, deals), checks their
quality, and builds department summaries, mailing lists, rankings of people
and products, and landing/streaming loads of delivered CSV files.  Every
public function takes and returns lazy DataFrames; only sinks and the gated
job run Spark actions.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
