"""anemo: preparing and clustering weather-station readings on Spark.

Read readings from Parquet or a database over JDBC, select a station and
number its readings by time, drop incomplete rows, convert wind speeds,
standardize features and cluster them with k-means, for one station or for
every station at once, in batch or as a stream.
"""

__version__ = "0.1.0"
