"""Composed jobs: the segment table build, the training and scoring runs and their reports."""
