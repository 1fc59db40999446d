"""Readers and writers: uploaded CSV lines, workbooks, CSV folders."""
