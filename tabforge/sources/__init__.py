"""Readers and writers: raw tables with declared schemas, feature stores, prediction sinks."""
