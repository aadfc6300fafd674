"""Spatial joins, implemented as equi-joins on grid cells followed by an exact predicate."""
