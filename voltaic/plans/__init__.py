"""End-to-end jobs and runnable reports over folders of tables."""
