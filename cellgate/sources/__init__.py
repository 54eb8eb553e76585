"""Readers for the gate's inputs and writers for its outputs."""
