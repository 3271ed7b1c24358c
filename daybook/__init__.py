"""Spark analytics for free-text lifestyle diaries written in Thai and English."""
