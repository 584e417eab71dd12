"""Domain intelligence on Spark: build and analyse a catalog of internet domains from stored observations."""

__version__ = "0.1.0"
