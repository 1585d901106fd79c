"""Readers and writers: table folders, landed CSV lines and files, JDBC."""
