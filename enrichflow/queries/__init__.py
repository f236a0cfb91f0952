"""Built-in queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is read-only and holds one Parquet table per input, named ``<table>.parquet``. Queries
that modify tables run the production job on copies in a scratch folder. Each query module has a
``*_sql`` module with equivalent DuckDB SQL, which the tests use to compute expected results.
"""
