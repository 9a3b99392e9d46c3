"""The statistics office's jobs and queries, with one package per subject area.

A module exposes up to three layers:

- transformations, which take DataFrames and return a DataFrame without writing anything;
- jobs, `(inputs, store) -> Outcome`, which update stored tables;
- queries, `(spark, data_dir) -> DataFrame`. A job's query runs the job against an empty scratch
  store and returns the stored data.

A `.sql` file next to a module is the reference implementation of the query of the same name, in
plain DuckDB SQL written for clarity rather than scale. The tests compare each query against it.
"""
