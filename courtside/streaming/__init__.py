"""Checkpointed streaming loaders."""
