"""Partitioning and execution utilities: layouts, tiling, salting, slicing and scratch tables."""
