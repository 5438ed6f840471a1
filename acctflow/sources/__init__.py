"""Schemas, readers and writers of the tables the jobs use."""

from acctflow.sources.tables import CrmTables, FactTables, SchemaMismatch, read_table

__all__ = ["CrmTables", "FactTables", "SchemaMismatch", "read_table"]
