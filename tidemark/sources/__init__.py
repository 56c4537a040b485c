"""Typed readers of the logs and history, the snapshot and history store, file metadata."""
