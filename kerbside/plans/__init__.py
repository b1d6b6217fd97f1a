"""Predefined jobs that run on a dataset directory, with one package per domain.

A job is a function ``(spark, data_dir) -> DataFrame``; any additional keyword arguments configure it. Jobs that write
output also accept ``output_dir`` and return the written data, read back from storage. If ``output_dir`` is omitted, a
new directory is created under ``spark.checkpoint.dir``.

Jobs that can be expressed in SQL have a reference query in an adjacent ``<job>.sql`` file; see
:mod:`kerbside.plans.definitions`.
"""
