"""grocerlens: retail order analytics on Spark DataFrames.

Ingest inbound order files, validate and publish the order fact table, apply
change feeds, and build profiling, margin, geography, trend, customer and
dashboard reports -- all as lazy DataFrame plans that Catalyst optimises and
Spark runs across a cluster.
"""

__version__ = "0.1.0"
