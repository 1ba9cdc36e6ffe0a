"""Predefined queries over a directory of Parquet tables: `query(spark, data_dir) -> DataFrame`.

Queries that write use a new store in the shared directory and never modify `data_dir`. Where a
query can be expressed in SQL, the adjacent `<QUERY>_SQL` constant holds an unoptimized reference
implementation in DuckDB's dialect. The tests compare each query's result against it.
"""
