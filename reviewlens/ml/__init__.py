"""Spark MLlib models of the review jobs; every trainer returns a saveable PipelineModel."""
