"""Spark-native analytics for short public posts ("statuses").

The package turns raw statuses into post records, archives them by
five-minute window, compacts and profiles the archive, counts words, builds
geohash heat maps as GeoJSON, trains has-media text classifiers and measures
them window by window on a live stream. Everything is expressed with
DataFrames, Spark ML and Structured Streaming; functions take DataFrames (or a
session and paths) and return DataFrames, so Catalyst plans the work.

Sub-packages:

* ``functions``  column expressions (geohash, word splitting, hashing, time)
* ``sources``    table readers, landed JSON parsing, archive layouts, GeoJSON sink
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      end-to-end batch jobs built from the operators
* ``streaming``  Structured Streaming jobs and their exactly-once sinks
"""

__version__ = "0.1.0"
