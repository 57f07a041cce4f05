"""Readers and writers for the jobs' inputs, stores and published outputs."""
