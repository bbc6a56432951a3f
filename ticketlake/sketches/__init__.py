"""Bounded-size sketches for approximate distinct counts, quantiles, heavy hitters and ID membership."""
