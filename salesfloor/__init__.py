"""salesfloor: Spark jobs for the performance data of a telemarketing sales team.

The package turns five raw inputs (call statistics per employee, personal data
per employee, the sales feed, the phone-call log and the personal-data change
feed) into department reports, rankings, data-quality reports, streaming
totals and models.  Every job is a lazy DataFrame plan built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the scan
and plans partial aggregation on its own.

Layout:

* ``functions``  column expressions (rates, money and percent formats,
  address parsing, outcome canonicalisation, UTC calendar fields)
* ``operators``  reusable table operators (employee view, per-group top n,
  once-per-key, duplicate marking, exact quantiles, sessions, components,
  change-feed merge, sampling)
* ``sources``    tables with declared schemas, CSV read and single-file
  publishing, SQL over the tables as views, versioned tables
* ``plans``      the jobs themselves, as ``DataFrame -> DataFrame`` functions,
  plus ``plans.jobs`` which loads a folder of tables and runs one job
* ``streaming``  Structured Streaming jobs: running totals, hourly and
  sliding windows, sessions, exactly-once landing, the change-feed merge
"""

__version__ = "0.1.0"
