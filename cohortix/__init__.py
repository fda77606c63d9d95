"""Customer analytics on Spark.

Ride-app conversion funnels, travel-site activity cohorts and behavioural
features, rule-based perk scoring, k-means customer segments with their
statistics, and banner A/B test readouts, all as DataFrame jobs; plus
loading raw tables with a quarantine, table profiles, tables maintained
from arriving batches, and Structured Streaming versions of the counts.
"""

__version__ = "0.1.0"
