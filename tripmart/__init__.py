"""tripmart: a Spark-native trip-record warehouse.

Loads monthly trip files and the zone lookup into typed raw tables, stages,
deduplicates and enriches trips, builds a trip fact and a zone dimension,
runs declarative data checks, profiles landed files and publishes dashboard
reports. Every step is a DataFrame function, so Catalyst plans each job as
a whole and the work scales with the cluster.
"""

__version__ = "0.1.0"
