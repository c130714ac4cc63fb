"""lodforge: building footprints and aerial point clouds to 3D building models, on Spark.

Every job is a function from DataFrames to DataFrames:

* ``lodforge.sources``   table readers with explicit schemas, CityJSON line parsing
* ``lodforge.functions`` column expressions (ring cleaning, areas, point-in-polygon, WKT)
* ``lodforge.operators`` the building blocks (crop, coverage, source choice, city objects, measures)
* ``lodforge.plans``     whole jobs that read a data folder and compose operators
* ``lodforge.streaming`` incremental versions of the coverage, feature-store and registry jobs
* ``lodforge.sinks``     writers for crops, indexes, features, layers and tiles
"""

__version__ = "0.1.0"
