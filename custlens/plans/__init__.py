"""End-to-end jobs that read the snapshot tables from a folder and chain the operators."""
