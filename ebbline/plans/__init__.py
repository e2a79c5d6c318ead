"""End-to-end jobs that combine sources, operators and models and write their results to an output directory."""
