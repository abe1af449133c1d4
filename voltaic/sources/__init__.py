"""Readers and writers: broker topics, exported reading files, silver and gold tables."""
