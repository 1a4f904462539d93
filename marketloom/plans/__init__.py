"""Report entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Reports that also publish files accept an ``out_dir``, which defaults to a new directory under the session's shared
checkpoint directory. The ``*_sql`` modules hold DuckDB SQL reference implementations used by the tests.
"""
