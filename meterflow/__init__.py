"""meterflow: electricity-meter consumption analytics on Spark.

Turns cumulative active, inductive and capacitive register readings into
hourly, daily, weekly and monthly consumption per meter and facility, computes
reactive-energy ratios, flags meters that reach the penalty limits, and keeps
the summary tables current in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
