"""voltaic: fault classification of multi-sensor equipment time series on Apache Spark.

Photovoltaic panels report voltage, current, temperature and irradiance every 20 seconds.
The package turns those readings into normalised wavelet scalograms, classifies each
device-day with a small convolutional network, stores features and predictions as
partitioned Parquet and answers per-device lookups and cluster monitoring rollups.
Every step is a DataFrame -> DataFrame function, shared by batch and streaming jobs.
"""

__version__ = "0.1.0"
