"""Readers and writers: raw tables, delimited files, JSON envelopes, listings, layers, audit."""

from tidemark.sources.tables import RawInputs, read_table
from tidemark.sources.layers import LayerStore

__all__ = ["RawInputs", "read_table", "LayerStore"]
