"""Tables maintained by Structured Streaming, with results independent of input order and batching."""
