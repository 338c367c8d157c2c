"""End-to-end jobs that compose operators, models, sources and sinks into schedulable pipelines."""
