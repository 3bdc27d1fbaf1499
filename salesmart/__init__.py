"""salesmart: retail sales loading and reporting on Spark.

Raw order feed -> typed lines -> money measures -> per-file quality gate ->
insert-only append to a date-partitioned fact table -> four summary marts ->
reports, plus run-log analytics. Every step is a DataFrame job.
"""

__version__ = "0.1.0"
