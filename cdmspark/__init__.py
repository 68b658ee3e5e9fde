"""Clinical documents to common-data-model tables on Spark.

Delivered C-CDA XML files are ingested into an entity-attribute-value (EAV) store, pivoted into
eleven typed tables, deduplicated, mapped to standard concepts and published, with data-quality
reports along the way.  Everything runs as DataFrame, Spark SQL and Structured Streaming plans.
"""

__version__ = "0.1.0"
