"""Readers and writers: the dataset catalog, landed tables, CSV lines, the shop API and sinks."""
