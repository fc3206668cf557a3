"""Jobs over a folder of tables: each reads what it needs from ``root`` and returns a DataFrame.

Every function here takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet``
folder per table. Modules may also carry DuckDB SQL stating the same result, used as an
independent check in the tests.
"""
