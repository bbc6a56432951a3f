"""Structured Streaming jobs: the four layers of each feed and the stateful jobs downstream of them."""
