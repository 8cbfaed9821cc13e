"""Structured Streaming jobs over folders where delivered files land."""
