"""Readers for the raw dump tables, raw text folders and XML record framing."""
