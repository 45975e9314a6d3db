"""starloader: turn document-database change streams into a star-schema warehouse with Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``starloader.sources`` reads the raw inputs (change messages, dump files,
  column catalogs, lakehouse tables) and appends or overwrites tables.
* ``starloader.functions`` holds column expressions: JSON value kinds,
  extended-JSON unwrapping, column-name sanitising and calendar columns.
* ``starloader.operators`` holds the set-based operators: change decoding and
  folding, document profiling and typing, schema matching and the warehouse load.
* ``starloader.streaming`` keeps tables current from an unbounded change stream.
* ``starloader.plans`` composes operators into jobs that take a table folder.
"""

__version__ = "0.1.0"
