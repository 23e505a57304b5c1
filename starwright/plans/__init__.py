"""Batch jobs that stage, load and maintain the warehouse."""
