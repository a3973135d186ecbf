"""Batch jobs. Each reads from input paths, writes to an output directory and returns its main table.

Tables are written to ``<output>/<name>.parquet`` and reports to ``<output>/reports/<name>.csv``. A rerun
overwrites the job's own tables and reports and leaves the rest of the directory unchanged.
"""
