"""Jobs that process monthly partitions from raw to gold, and their pipeline configuration."""
