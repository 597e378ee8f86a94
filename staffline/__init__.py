"""Spark-native engine for migrating, validating and reporting on hiring data.

The package loads historical CSV landing files into typed tables, ingests JSON
request batches in bulk or as a stream, keeps every rejected row with its
reason, snapshots tables to Avro and restores them, and reports hires per
department, job and period. Every step is a DataFrame transformation that
Catalyst plans and the executors run; nothing passes table data through the
Python driver.
"""

from staffline.entities import DEPARTMENTS, ENTITIES, HIRED_EMPLOYEES, JOBS, Entity

__all__ = ["DEPARTMENTS", "ENTITIES", "HIRED_EMPLOYEES", "JOBS", "Entity"]
