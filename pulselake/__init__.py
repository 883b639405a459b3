"""A Spark data lake for health and workout exports from wearable devices."""

from pulselake.datasets import DATASETS, HEALTH, WORKOUTS, Dataset

__all__ = ["DATASETS", "HEALTH", "WORKOUTS", "Dataset"]
