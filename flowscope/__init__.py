"""flowscope: network-flow botnet analytics on Apache Spark.

Captured frames are decoded into packets, grouped into directional 5-tuple
flows with 25 statistics, scored by an MLlib detector (or a fixed rule) and
rolled up into host verdicts, alerts and reports, in batch and with
Structured Streaming.
"""

__version__ = "0.1.0"
