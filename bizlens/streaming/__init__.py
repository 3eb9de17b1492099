"""Incremental jobs: tables kept current as rows arrive, safe to stop and restart."""
