"""batchlens: trip analytics, data profiling, file-layout and Spark event-log jobs on the DataFrame API.

The package is organised by role:

* ``sources``   readers and writers for the trip deliveries, the zone lookup, event logs, the run ledger
* ``functions`` column expressions shared by the jobs (calendar labels, cleaning rules, plan-text parsing)
* ``operators`` DataFrame-to-DataFrame building blocks (cleaning, lookups, summaries, profiles, layout)
* ``plans``     end-to-end jobs that read a folder of tables and return one result DataFrame
* ``streaming`` Structured Streaming versions of the jobs that must stay current as files arrive

Every operator takes and returns DataFrames; none collects rows, prints, or changes session settings.
"""

__version__ = "0.1.0"
