"""Spark-native processing of monthly gridded climate data.

Land-surface model output and satellite precipitation arrive as flattened
monthly grids. The library clips them to a region, keeps one delivery per
cell and month, aligns the two products, converts units and computes each
cell's water balance and capped running water availability, plus the catalog,
ingest, export, quality and analysis jobs around that table.
"""
