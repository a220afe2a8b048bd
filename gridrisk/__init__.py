"""gridrisk: heat-risk exposure analytics on Spark DataFrames.

Daily gridded heat-risk forecasts are grouped into connected regions,
overlaid on postal-zone boundaries, and given area-weighted zone
indicators.  The package also derives the zone vulnerability index from
raw health, climate and ambulance records, answers the dashboard's
hotspot questions over whole archives, and keeps a dated snapshot archive
current with Structured Streaming.

Layout:

* ``sources``   -- table readers with declared schemas, WKB decoding,
  archive listings and the variable dictionary.
* ``functions`` -- column expressions: projections, zone keys, dates and
  archive key formats.
* ``operators`` -- DataFrame -> DataFrame building blocks: region
  labelling, cell/zone overlay, areal interpolation, ranks, thresholds.
* ``plans``     -- whole jobs taking ``(spark, root)`` where ``root`` is a
  folder holding the input tables as ``<name>.parquet``.
* ``streaming`` -- incremental refresh jobs built on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
