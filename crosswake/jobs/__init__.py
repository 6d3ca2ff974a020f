"""Batch jobs that write reports and maintain stored tables. Every job can be interrupted and rerun."""
