"""Readers that load tables, graph dumps, CSV responses and JSON documents into DataFrames."""
