"""Readers and writers for the shop tables, CSV, JDBC and typed table loads."""
