"""Jobs and reports, with one package per subject area.

In each package, `queries` contains the public entry points, which take a SparkSession and a data directory.
The other modules implement the logic as DataFrame transformations. Each `.sql` file is the DuckDB
equivalent of the query with the same name (see `kerbline.statements`).
"""
