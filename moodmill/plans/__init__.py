"""End-to-end jobs: archive, match, score, store and report."""
