"""Multi-step jobs: loading statements, publishing views and writing report tables."""
