"""Support-ticket intake, warehousing, reply grading and analytics on Apache Spark."""

__version__ = "0.1.0"
