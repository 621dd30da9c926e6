"""sensorcast: air-quality time-series analytics on Spark.

Readings from many stations are aligned on the hour, turned into calendar,
lag, rolling and band features, used to train and compare one- to three-day
forecasts with MLlib, explained with Shapley attributions, and checked
against threshold, change and trend alert rules, in batch and streaming.

Subpackages:

* ``sources``   - declared table schemas, payload flattening, table sinks
* ``functions`` - column expressions (time parsing, hour rounding, bands)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``models``    - training, scoring and the model registry
* ``explain``   - Shapley attributions and their summaries
* ``plans``     - composite jobs and the query catalogue
* ``streaming`` - Structured Streaming jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
