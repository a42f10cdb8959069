"""hydrolens: water-meter analytics as composable Spark DataFrame operators.

Subpackages:

* ``sources``   -- readers for the stored tables and for raw JSON / GeoJSON files.
* ``functions`` -- column expressions (text clean-up, JSON field access, time
  parsing, money, planar geometry) used inside the operators.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: validation,
  contract cleaning, dashboards, search, geography, metering, storage, exports.
* ``plans``     -- named jobs that read a table folder and return one result.
* ``streaming`` -- the checkpointed incremental reading loader.
"""

__version__ = "0.1.0"
