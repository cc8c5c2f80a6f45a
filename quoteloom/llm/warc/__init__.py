"""Read and write web archives (WARC, ISO 28500), and group their records into captures."""
