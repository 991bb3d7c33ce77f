"""Emergency-room bed availability analytics on Spark.

The package turns landed API responses (XML) and topic records (JSON) into
typed readings, maintains the hospital directory, rolls readings up into
hourly saturation statistics and answers the dashboard's questions.

Layout:

* ``functions`` - column expressions (parsing, regions, time, exact rounding).
* ``sources``   - reading landed tables, XML and JSON decoding, storage sinks.
* ``operators`` - DataFrame -> DataFrame transforms shared by batch and streams.
* ``plans``     - jobs that read, transform and write (roll-up, directory load,
  live feed, dashboard refresh).
* ``streaming`` - Structured Streaming jobs over the topic.
* ``datasets``  - every named dataset as a function of (spark, tables folder).
* ``session``   - a Spark session configured the way the jobs expect.
"""

__all__ = ["datasets"]
