"""Batch jobs that read and write folders. Each can be rerun or restarted safely."""
