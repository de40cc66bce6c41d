"""The live monitoring job: Structured Streaming queries over broker records."""
