"""aerofuel: flight fuel and emissions analytics on Apache Spark.

The package turns raw aircraft position snapshots into enriched flight
records, keeps a keyed flight feature table current from a message stream,
builds per-route minute series with distance and fuel burnt, and trains,
selects and batch-scores fuel-consumption models.  Everything is expressed
with DataFrame, Spark SQL, Structured Streaming and Spark ML primitives so
that Catalyst plans the work and it scales out with the cluster.

Layout:
    sources/    readers for landed tables, snapshot files and message logs
    functions/  column expressions (geodesy, units, calendar, versions)
    operators/  DataFrame -> DataFrame building blocks
    models/     encoders, scalers, regressors, metrics, registry
    plans/      end-to-end jobs taking (spark, data_dir, **parameters)
    streaming/  Structured Streaming jobs (ingest, feature sink, totals)
    sinks/      table writers (partitioned, idempotent, versioned)
"""

__version__ = "0.1.0"
