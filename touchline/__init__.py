"""touchline: prepare, validate and incrementally load a football-season warehouse on Spark.

The package is organised by role:

* ``sources``   -- readers for the landing zone (tables, staged CSV) and sinks.
* ``functions`` -- column expressions: text parsing, strict integer parsing, repeatable random draws.
* ``operators`` -- reusable relational building blocks: keep-latest, distributed ordinals,
  first-violation rules, insert-only routing.
* ``plans``     -- the jobs: table contracts, preparation, dimensions, loads, data-quality audits,
  sketches and reports.
* ``streaming`` -- Structured Streaming versions of the results, cards and load jobs.

Every job is a function ``job(spark, tables_dir, ...) -> DataFrame`` that reads the landing tables
from ``tables_dir`` and returns a DataFrame; jobs that write tables do so under a fresh run folder
inside the session's ``spark.checkpoint.dir``. ``python -m touchline --list`` lists the jobs and
``python -m touchline JOB TABLES_DIR --out PATH`` runs one.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
