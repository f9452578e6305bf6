"""Multi-step jobs: request runs, publishing, loading and refreshing tables."""
