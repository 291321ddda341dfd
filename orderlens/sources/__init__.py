"""Readers and writers: declared-schema tables, headed CSV folders, JSON records and upload files."""
