"""shopfloor: factory machine telemetry analytics on Apache Spark.

Batch and streaming jobs over machine-state events, sensor readings and
quality inspections: conforming and quarantine, machine state history,
production and OEE, reliability, wear and maintenance, alerts, fault
labelling and models. Every job is a DataFrame-in, DataFrame-out function.
"""
