"""The named jobs.

Every job has a function ``job(spark, folder, ...) -> DataFrame`` that reads
the stored line tables from ``folder`` and returns its result lazily, plus,
where the job exports files, a ``write_*`` function taking input and output
paths.  ``python -m fieldwork.plans.cli`` runs the exports from a shell.
"""
