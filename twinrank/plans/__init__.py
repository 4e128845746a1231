"""End-to-end batch jobs that compose operators with stored tables and indexes."""
