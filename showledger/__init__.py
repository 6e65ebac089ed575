"""A commission warehouse and report suite for a live-commerce agency, built on Apache Spark."""
