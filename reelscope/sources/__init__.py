"""Inputs and outputs: declared raw schemas, catalog loading, exact TSV text, report sinks."""
