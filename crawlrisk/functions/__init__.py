"""Spark SQL expressions over single values.

Every function takes and returns SQL expression strings, for use in `selectExpr`, `expr` or `spark.sql`.
The expressions use only built-in functions, so they run inside the JVM. Strings are used instead of `Column`
objects so that a whole expression reaches the JVM in one Py4J call rather than several calls per node.

Regex patterns use possessive quantifiers (`*+`, `++`) throughout. These never backtrack and use no stack, which
keeps matching linear on very large or adversarial input.
"""
