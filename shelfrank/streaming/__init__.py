"""Structured Streaming jobs on the live rating feed. All can be stopped and resumed at any point."""
