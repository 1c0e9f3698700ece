"""Sources and sinks: the lake listing and its records, the lake CSV, staging and fact tables."""
