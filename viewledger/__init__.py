"""Load, validate and report on daily snapshots of video channels with Spark."""

__version__ = "0.1.0"
