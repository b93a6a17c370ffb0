"""Data sources and sinks: tables, workbooks, CSV files, websites and text models."""
