"""DataFrame transformations that are independent of tables and paths and compose with ``DataFrame.transform``.

Daily time series operators take the key column as ``by``, expect one row per key and date, and are lazy. Operators
that count hot keys, iterate, fit a model or reuse a result trigger Spark jobs eagerly when called.
"""
