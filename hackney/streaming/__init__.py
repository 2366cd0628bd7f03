"""Structured Streaming jobs over landing folders of trip files and meter messages."""
