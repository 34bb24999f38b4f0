"""Structured Streaming: restartable sinks and tables updated incrementally from the play stream."""
