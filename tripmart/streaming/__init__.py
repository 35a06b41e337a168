"""Structured Streaming: landing files once, and keeping staged trips and reports current."""
