"""Readers and writers: stored tables, labelled CSV files, message streams, databases."""
