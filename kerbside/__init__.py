"""kerbside: Spark jobs that clean and summarize vehicle data landed from public web APIs.

Three services feed it: an alternative-fuel station locator, a vehicle safety-complaint
service and a fuel-economy vehicle service. The package holds

- ``functions``: column expressions (dates, URLs, phones, component lists, names),
- ``operators``: DataFrame -> DataFrame steps (dedup, first/latest per key, quantile cut, ...),
- ``sources``: request building, fetching on executors, JSON and XML response scans,
- ``sinks``: CSV export, dated history tables, JDBC append,
- ``plans``: the stations, complaints and vehicle jobs plus their reports,
- ``streaming``: restartable streaming versions of the registry and counting jobs.
"""

__version__ = "0.1.0"
