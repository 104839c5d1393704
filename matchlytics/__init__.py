"""Spark-native analytics for ball-by-ball cricket league data."""
