"""Restartable streaming jobs that incrementally update results from feeds with late and duplicate messages."""
