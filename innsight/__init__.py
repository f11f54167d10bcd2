"""innsight: hotel booking and weather analytics on Spark.

Totals nights per hotel, separates popular hotels from unpopular ones,
classifies stays by length, keeps running per-hotel stay counts for guests
with and without children, and enriches the results with hotel details and
mean temperatures decoded from JSON hotel messages, in batch and streaming.
"""

__version__ = "0.1.0"
