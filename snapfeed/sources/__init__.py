"""Inputs: declared-schema tables, directory listings and the record reader."""
