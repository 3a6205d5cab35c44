"""Scalar expressions.

`text`, `numbers` and `dates` return Columns. `coercion`, `wkt`, `lines`, `boxes` and `sphere` take and
return SQL strings (see `sql`), because their expressions are long and nest inside each other's lambdas.
All of these run in the JVM. `projection` and `patches` use Arrow UDFs because they perform hundreds of
operations per vertex, and Spark interprets higher-order function lambdas instead of compiling them.
"""
