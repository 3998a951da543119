"""Trip data profiling: column profiles, distributions, sketches and samples."""
