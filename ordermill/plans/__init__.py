"""Job entry points that bind transformations to source tables and default business parameters.

Every public function in the job modules takes ``(spark, source_dir)`` and returns a DataFrame.
Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with a reference implementation in plain DuckDB SQL,
not optimised for scale. The tests compare the results of the two.
"""
