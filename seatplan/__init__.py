"""seatplan: capacity- and budget-constrained class allocation on Spark.

A yearly planning run for a tutoring charity: clean the roster of enrolled
students and the waiting-list sign-up forms, project next year's grades, rank
applicants by sign-up time, generate candidate classes per school and grade,
decide which classes open and who sits where (keeping classmates together,
within seats and budget), and publish the assignments and indicators.

Sub-packages:

* ``sources``   - input schemas, table readers, the parameter loader, sinks.
* ``functions`` - column expressions (date parsing, grade projection, names).
* ``operators`` - DataFrame -> DataFrame building blocks (rosters, classes,
  ranking, block packing, allocation, audits, data-quality checks, reports).
* ``plans``     - end-to-end jobs composed from the operators.
* ``streaming`` - Structured Streaming intake of sign-up forms.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
