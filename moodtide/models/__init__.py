"""Emotion classifiers: scoring, training and evaluation."""
