"""urbanlake: a Spark-native lakehouse for city mobility sensor feeds.

Raw SensorThings observation records land as bronze; the library types and
deduplicates them into silver, checks a data contract, publishes an hourly
bike-availability mart, and derives station states, alerts, coverage and volume
estimates, baseline forecasts, map layers and a verifiable stratified sample.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["config"]
