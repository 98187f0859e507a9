"""tidemark: star-schema fact loading on Spark.

Composable DataFrame operators for loading and maintaining a type-1 fact
table (quality and retention gates, key cleaning, point-in-time and
calendar lookups, priority deduplication, hash-based change detection,
upserts, backlog catch-up, partition retention and serving views), with a
distribution-centre stock pipeline built from them in ``tidemark.plans``.
"""

__version__ = "0.1.0"
