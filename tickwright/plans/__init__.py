"""Predefined queries over a dataset, each a function of ``(spark, data_dir)``.

A plan connects a dataset's tables to operators, jobs or streams. It never modifies the dataset:
any output is written to ``work_dir``, which defaults to a new scratch directory. Plans are
idempotent: rerunning with the same ``work_dir`` resumes from its state and gives the same result.

The ``*_sql`` modules contain equivalent DuckDB SQL queries, used as references in the tests.
"""
