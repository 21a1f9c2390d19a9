"""Readers for the crawl, the labelled set and saved models, plus storage for job output tables."""
