"""crashlens: road-crash analytics on Apache Spark.

Queries are lazy DataFrames over the crash extracts; see ``crashlens.jobs``
for one entry point per query and ``crashlens.plans`` for their definitions.
"""

# Part of every job's state folder name: a release that changes a stream's
# plan starts new checkpoints instead of resuming incompatible ones.
__version__ = "0.2.0"
