"""Reports of the five business domains.

Each module holds pure DataFrame functions over the domain's tables, a
`run_*` job per report taking (spark, base_dir) where base_dir holds one
Parquet dataset per table, and the equivalent DuckDB SQL of each report as a
module constant (`*_SQL`), used by the tests to check the Spark plans.
"""
