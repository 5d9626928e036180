"""Column expressions that use only built-in Spark functions and are independent of the session time zone.

Building a large expression takes hundreds of JVM calls, a noticeable overhead in a three-second
micro-batch. Columns are immutable, so the builders of large expressions are cached, here and in the operators.
"""
