"""Structured Streaming: raw files to silver, gold upserts per micro-batch, running reports."""
