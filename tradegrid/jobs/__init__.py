"""Restartable batch jobs that ingest feeds and publish reports."""
