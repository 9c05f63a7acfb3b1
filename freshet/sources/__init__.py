"""Input source definitions for batch and streaming reads."""
