"""Road-telemetry analytics on Apache Spark.

The package ingests, cleans, archives and publishes five city telemetry feeds
(vehicle, GPS, traffic camera, weather, emergency), summarises them in batch or
as Structured Streaming jobs, rebuilds vehicle journeys from their movement
legs, and trains and compares fuel-type classifiers with MLlib.

Layout:

* ``functions``  column expressions (time parsing, ids, geodesy, JSON typing)
* ``sources``    readers and writers (tables, broker records, CSV archives, HTTP)
* ``operators``  DataFrame -> DataFrame transforms, the reusable building blocks
* ``plans``      end-to-end jobs of the form ``job(spark, root)`` over a table folder
* ``streaming``  Structured Streaming jobs with checkpoints and idempotent sinks
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
