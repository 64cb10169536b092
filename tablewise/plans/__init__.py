"""The injury-analytics jobs.

Each job is a function of ``(spark, data_dir)`` that reads the injury tables from
``data_dir`` and returns a DataFrame; jobs that publish a table also write it under
the shared work folder (see :mod:`tablewise.session`).
"""
