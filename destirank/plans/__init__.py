"""Batch jobs. Each reads its inputs, writes its results under an output path, and returns its main DataFrame."""
