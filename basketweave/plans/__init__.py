"""Composed jobs: panels, splits, training, scoring, selection and refresh."""
