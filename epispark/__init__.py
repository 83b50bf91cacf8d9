"""Spark-native outbreak surveillance: clean situation reports, build zone-by-day
panels, proximity and mobility features, labels, models, text enrichment and a
star schema, all as DataFrame jobs that scale with the input."""

__version__ = "0.1.0"
