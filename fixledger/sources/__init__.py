"""Readers and writers: workbooks, CSV, web pages, databases and the table store."""
